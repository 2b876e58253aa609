-- uses: silver_trips
SELECT rate_code_id AS rate_code_sk, rate_code_description FROM silver_trips GROUP BY ALL

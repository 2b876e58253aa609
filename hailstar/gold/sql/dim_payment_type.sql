-- uses: silver_trips
SELECT payment_type_id AS payment_type_sk, payment_type_description FROM silver_trips GROUP BY ALL

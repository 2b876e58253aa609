-- uses: fact_trips
SELECT
    pickup_date_sk, pu_zone_sk,
    count(*) AS total_trips, sum(total_amount)::DECIMAL(28, 2) AS total_revenue
FROM fact_trips
WHERE pickup_date_sk BETWEEN 20241215 AND 20250314 AND pu_zone_sk = (
    SELECT pu_zone_sk FROM fact_trips WHERE pu_zone_sk IS NOT NULL
    GROUP BY pu_zone_sk ORDER BY count(*) DESC, pu_zone_sk LIMIT 1
)
GROUP BY ALL

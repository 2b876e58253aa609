-- uses: silver_trips, dim_time
SELECT
    service_type, time_slot, payment_type_description,
    count(*) AS total_trips,
    count(*) FILTER (tip_amount > 0) AS tipped_trips,
    100 * sum(tip_amount)::DOUBLE / sum(fare_amount)::DOUBLE AS tip_percentage,
    median(100 * tip_amount::DOUBLE / fare_amount::DOUBLE) AS median_tip_percentage
FROM silver_trips JOIN dim_time ON time_sk = hour(pickup_datetime_utc)
WHERE fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY ALL

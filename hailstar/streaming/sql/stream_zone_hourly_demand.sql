-- uses: typed_trips
SELECT
    pu_location_id,
    date_trunc('hour', pickup_datetime_utc) AS window_start,
    count(*) AS total_trips,
    sum(passenger_count)::BIGINT AS passengers,
    sum(total_amount)::DECIMAL(28, 2) AS total_revenue
FROM typed_trips
GROUP BY ALL

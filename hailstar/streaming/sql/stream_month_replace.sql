-- uses: current_yellow AS yellow_trips, typed_trips
SELECT
    pickup_datetime_utc::DATE AS trip_date,
    count(*) AS total_trips,
    sum(total_amount)::DECIMAL(28, 2) AS total_revenue
FROM typed_trips
WHERE service_type = 'yellow'
GROUP BY ALL

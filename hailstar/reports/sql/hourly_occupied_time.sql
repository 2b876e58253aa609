-- uses: typed_trips
WITH spans AS (
    SELECT
        service_type,
        date_trunc('second', pickup_datetime_utc) AS pickup,
        date_trunc('second', dropoff_datetime_utc) AS dropoff
    FROM typed_trips
),
hours AS (
    SELECT *, unnest(range(date_trunc('hour', pickup), dropoff, INTERVAL 1 HOUR)) AS hour_start
    FROM spans
    WHERE dropoff > pickup
)
SELECT
    service_type, hour_start,
    count(*) AS active_trips,
    sum(date_diff(
        'second', greatest(pickup, hour_start), least(dropoff, hour_start + INTERVAL 1 HOUR)
    ))::BIGINT AS occupied_seconds
FROM hours
GROUP BY ALL

-- uses: typed_trips
WITH memberships AS (
    SELECT
        borough, trip_distance,
        date_diff('second', pickup_datetime_utc, dropoff_datetime_utc) AS seconds,
        time_bucket(INTERVAL 15 MINUTE, dropoff_datetime_utc)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM typed_trips JOIN taxi_zones ON locationid = pu_location_id
)
SELECT
    borough, window_start,
    count(*) AS total_trips,
    3600 * sum(trip_distance)::DOUBLE / sum(seconds) AS mph
FROM memberships
WHERE seconds > 0 AND trip_distance > 0
GROUP BY ALL

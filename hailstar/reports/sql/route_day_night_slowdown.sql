-- uses: placed_trips
WITH speeds AS (
    SELECT
        pu_zone_sk, do_zone_sk,
        pickup_time_sk BETWEEN 6 AND 21 AS by_day,
        3600 * trip_distance::DOUBLE / trip_duration_seconds AS mph
    FROM placed_trips
    WHERE do_zone_sk IS NOT NULL AND trip_duration_seconds > 0 AND trip_distance > 0
)
SELECT
    pu_zone_sk, do_zone_sk,
    count(*) FILTER (by_day) AS day_trips,
    count(*) FILTER (NOT by_day) AS night_trips,
    median(mph) FILTER (by_day) AS day_mph,
    median(mph) FILTER (NOT by_day) AS night_mph,
    night_mph / day_mph AS slowdown
FROM speeds
GROUP BY pu_zone_sk, do_zone_sk
HAVING day_trips > 0 AND night_trips > 0

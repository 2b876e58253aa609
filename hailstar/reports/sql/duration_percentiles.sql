-- uses: placed_trips
SELECT
    pu_zone_sk, zone AS zone_id, borough,
    quantile_cont(trip_duration_seconds, 0.5) AS p50_duration_seconds,
    round(quantile_cont(trip_duration_seconds, 0.9), 1) AS p90_duration_seconds
FROM placed_trips
WHERE trip_duration_seconds > 0
GROUP BY ALL
ORDER BY p90_duration_seconds DESC, pu_zone_sk

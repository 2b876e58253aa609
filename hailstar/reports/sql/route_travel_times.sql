-- uses: placed_trips, dim_time
SELECT
    pu_zone_sk, do_zone_sk, time_slot,
    count(*) AS total_trips,
    quantile_cont(trip_duration_seconds, 0.5) AS p50_duration_seconds,
    round(quantile_cont(trip_duration_seconds, 0.9), 1) AS p90_duration_seconds
FROM placed_trips JOIN dim_time ON time_sk = pickup_time_sk
WHERE do_zone_sk IS NOT NULL AND trip_duration_seconds > 0
GROUP BY ALL

-- uses: fact_trips
SELECT
    pu_zone_sk,
    count(*) AS total_trips,
    quantile_disc(trip_duration_seconds, 0.5)::DOUBLE AS p50_seconds,
    quantile_disc(trip_duration_seconds, 0.9)::DOUBLE AS p90_seconds,
    quantile_disc(trip_duration_seconds, 0.99)::DOUBLE AS p99_seconds
FROM fact_trips
WHERE pu_zone_sk IS NOT NULL AND trip_duration_seconds > 0
GROUP BY pu_zone_sk

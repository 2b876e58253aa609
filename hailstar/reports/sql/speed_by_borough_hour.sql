-- uses: placed_trips
SELECT
    borough,
    if(pickup_time_sk BETWEEN 6 AND 21, 'DIURNO (6h-22h)', 'NOCTURNO (22h-6h)') AS day_night_band,
    pickup_time_sk AS hour_of_day,
    avg(3600 * trip_distance::DOUBLE / trip_duration_seconds) AS avg_mph
FROM placed_trips
WHERE trip_duration_seconds > 0 AND trip_distance > 0
GROUP BY ALL
ORDER BY borough, hour_of_day

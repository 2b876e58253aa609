-- uses: fact_trips
SELECT
    time_sk,
    time_sk AS hour_of_day,
    CASE
        WHEN time_sk < 6 OR time_sk > 21 THEN 'Madrugada'
        WHEN time_sk < 12 THEN 'Mañana'
        WHEN time_sk < 17 THEN 'Tarde'
        ELSE 'Noche'
    END AS time_slot
FROM (SELECT DISTINCT unnest([pickup_time_sk, dropoff_time_sk]) AS time_sk FROM fact_trips)
ORDER BY time_sk

-- One running total over all starts and ends, also read off at every midnight.
-- uses: typed_trips
WITH steps AS (
    SELECT unnest([pickup_datetime_utc, dropoff_datetime_utc]) AS instant, unnest([1, -1]) AS step
    FROM typed_trips
    WHERE dropoff_datetime_utc > pickup_datetime_utc
    UNION ALL
    SELECT unnest(range(TIMESTAMP '2015-01-01', TIMESTAMP '2025-09-01', INTERVAL 1 DAY)), 0
),
levels AS (
    SELECT instant, sum(sum(step)) OVER (ORDER BY instant) AS under_way FROM steps GROUP BY instant
)
SELECT instant::DATE AS trip_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1

-- uses: placed_trips
WITH calendar AS (
    SELECT
        borough,
        unnest((
            SELECT generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY) FROM placed_trips
        ))::DATE AS trip_date
    FROM (SELECT DISTINCT borough FROM placed_trips)
),
daily AS (
    SELECT calendar.borough, calendar.trip_date, count(pu_zone_sk) AS total_trips
    FROM calendar
    LEFT JOIN placed_trips
        ON placed_trips.borough IS NOT DISTINCT FROM calendar.borough
        AND placed_trips.trip_date = calendar.trip_date
    GROUP BY ALL
)
SELECT
    *,
    if(count(*) OVER one_week = 7, sum(total_trips) OVER one_week / 7, NULL) AS mean_7d,
    if(count(*) OVER four_weeks = 28, sum(total_trips) OVER four_weeks / 28, NULL) AS mean_28d
FROM daily
WINDOW
    one_week AS (PARTITION BY borough ORDER BY trip_date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY borough ORDER BY trip_date ROWS 27 PRECEDING)

-- uses: placed_trips
WITH leaders AS (
    SELECT
        year_month_key, [zone, dropoff_zone] AS ends, count(*) AS total_trips,
        rank() OVER (PARTITION BY year_month_key ORDER BY count(*) DESC)::INTEGER AS rank
    FROM placed_trips
    WHERE do_zone_sk IS NOT NULL
    GROUP BY year_month_key, borough, zone, dropoff_borough, dropoff_zone
    QUALIFY rank <= 10
)
SELECT
    unnest(['PICKUP', 'DROPOFF']) AS type, year_month_key, unnest(ends) AS zone, total_trips, rank
FROM leaders
ORDER BY year_month_key, type, rank, zone

-- uses: placed_trips
WITH ends AS (
    SELECT
        unnest(['PICKUP', 'DROPOFF']) AS type, year_month_key,
        unnest([borough, dropoff_borough]) AS borough, unnest([zone, dropoff_zone]) AS zone
    FROM placed_trips
    WHERE do_zone_sk IS NOT NULL
)
SELECT
    *, count(*) AS total_trips,
    rank() OVER (PARTITION BY type, year_month_key ORDER BY count(*) DESC)::INTEGER AS rank
FROM ends
GROUP BY type, year_month_key, borough, zone
QUALIFY rank <= 10
ORDER BY year_month_key, type, rank, borough, zone

-- uses: yellow_by_version AS yellow_trips, typed_trips
WITH versions AS (
    SELECT 0 AS version, NULL::TIMESTAMP AS as_of
    UNION SELECT dense_rank() OVER (ORDER BY issued_at), issued_at FROM yellow_reissues
), trips AS (
    SELECT version, strftime(pickup_datetime_utc, '%Y-%m') AS year_month_key, total_amount
    FROM typed_trips JOIN versions ON service_type = 'green' OR file_year = version
), totals AS (
    SELECT
        version::INTEGER AS version, as_of, year_month_key,
        count(trips.version) AS total_trips,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue
    FROM versions
    CROSS JOIN (SELECT DISTINCT year_month_key FROM trips)
    LEFT JOIN trips USING (version, year_month_key)
    GROUP BY ALL
)
SELECT
    *,
    total_trips - lag(total_trips) OVER states AS trips_change,
    (total_revenue - lag(total_revenue) OVER states)::DECIMAL(28, 2) AS revenue_change
FROM totals
WINDOW states AS (PARTITION BY year_month_key ORDER BY version)

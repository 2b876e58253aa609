-- uses: typed_trips
WITH trips AS (
    SELECT
        total_amount,
        strftime(pickup_datetime_utc, '%Y-%m') AS year_month_key,
        date_trunc('month', pickup_datetime_utc) + INTERVAL 2 MONTH AS closes_with,
        make_date(file_year, file_month, 1) >= closes_with AS late
    FROM typed_trips
    WHERE service_type = 'yellow'
)
SELECT
    year_month_key,
    count(*) FILTER (NOT late) AS booked_trips,
    coalesce(sum(total_amount) FILTER (NOT late), 0)::DECIMAL(28, 2) AS booked_revenue,
    count(*) FILTER (late) AS late_trips,
    coalesce(sum(total_amount) FILTER (late), 0)::DECIMAL(28, 2) AS late_revenue,
    closes_with <= (SELECT max(make_date(file_year, file_month, 1)) FROM yellow_trips) AS closed
FROM trips
GROUP BY year_month_key, closes_with

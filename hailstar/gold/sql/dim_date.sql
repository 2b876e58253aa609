-- uses: typed_trips
SELECT
    date_key,
    strftime(date_key, '%Y%m%d')::INTEGER AS date_sk,
    year(date_key)::INTEGER AS year,
    month(date_key)::INTEGER AS month,
    strftime(date_key, '%Y-%m') AS year_month_key,
    day(date_key)::INTEGER AS day_of_month,
    strftime(date_key, '%a') AS day_of_week_name,
    isodow(date_key)::INTEGER AS day_of_week_iso
FROM (
    SELECT DISTINCT unnest([pickup_datetime_utc, dropoff_datetime_utc])::DATE AS date_key
    FROM typed_trips
)
ORDER BY date_key

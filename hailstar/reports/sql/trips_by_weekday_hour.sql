-- uses: typed_trips
SELECT
    isodow(pickup_datetime_utc)::INTEGER AS day_of_week_iso,
    strftime(pickup_datetime_utc, '%a') AS day_of_week_name,
    hour(pickup_datetime_utc)::INTEGER AS hour_of_day,
    count(*) AS total_trips
FROM typed_trips
GROUP BY ALL
ORDER BY day_of_week_iso, hour_of_day

-- uses: trips_by_weekday_hour
SELECT day_of_week_name, hour_of_day, total_trips
FROM trips_by_weekday_hour
ORDER BY total_trips DESC, day_of_week_iso, hour_of_day
LIMIT 5

-- uses: top_zones_monthly, top_routes_monthly, revenue_tips_by_borough, speed_by_borough_hour
-- uses: duration_percentiles, trips_by_weekday_hour, peak_hours
SELECT
    report, type, year_month_key, borough, zone, pu_zone_sk, zone_id, day_night_band,
    day_of_week_iso, day_of_week_name, hour_of_day, total_trips, rank, total_revenue, total_tips,
    tip_percentage, avg_mph, p50_duration_seconds, p90_duration_seconds
FROM (
    SELECT 'top_zones_monthly' AS report, * FROM top_zones_monthly
    UNION ALL BY NAME SELECT 'top_routes_monthly' AS report, * FROM top_routes_monthly
    UNION ALL BY NAME SELECT 'revenue_tips_by_borough' AS report, * FROM revenue_tips_by_borough
    UNION ALL BY NAME SELECT 'speed_by_borough_hour' AS report, * FROM speed_by_borough_hour
    UNION ALL BY NAME SELECT 'duration_percentiles' AS report, * FROM duration_percentiles
    UNION ALL BY NAME SELECT 'trips_by_weekday_hour' AS report, * FROM trips_by_weekday_hour
    UNION ALL BY NAME SELECT 'peak_hours' AS report, * FROM peak_hours
)

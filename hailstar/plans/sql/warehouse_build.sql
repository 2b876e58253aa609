-- uses: silver_yellow, silver_green, fact_trips, dim_date, dim_time, dim_zones, dim_vendor
-- uses: dim_rate_code, dim_payment_type, dim_trip_type, dim_service_type
SELECT 'silver_zones' AS model, 'silver' AS layer, count(*) AS row_count FROM taxi_zones
UNION ALL SELECT 'silver_yellow', 'silver', count(*) FROM silver_yellow
UNION ALL SELECT 'silver_green', 'silver', count(*) FROM silver_green
UNION ALL SELECT 'silver_trips', 'silver', count(*) FROM silver_trips
UNION ALL SELECT 'dim_date', 'gold', count(*) FROM dim_date
UNION ALL SELECT 'dim_time', 'gold', count(*) FROM dim_time
UNION ALL SELECT 'dim_zones', 'gold', count(*) FROM dim_zones
UNION ALL SELECT 'dim_vendor', 'gold', count(*) FROM dim_vendor
UNION ALL SELECT 'dim_rate_code', 'gold', count(*) FROM dim_rate_code
UNION ALL SELECT 'dim_payment_type', 'gold', count(*) FROM dim_payment_type
UNION ALL SELECT 'dim_trip_type', 'gold', count(*) FROM dim_trip_type
UNION ALL SELECT 'dim_service_type', 'gold', count(*) FROM dim_service_type
UNION ALL SELECT 'fact_trips', 'gold', count(*) FROM fact_trips

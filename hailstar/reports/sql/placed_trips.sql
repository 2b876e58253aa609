-- The fact's trips from listed zones, with their pickup day and the names of both ends.
-- uses: fact_trips
SELECT
    fact_trips.*,
    strptime(pickup_date_sk::TEXT, '%Y%m%d')::DATE AS trip_date,
    year(trip_date)::INTEGER AS year,
    strftime(trip_date, '%Y-%m') AS year_month_key,
    origin.borough, origin.zone,
    destination.borough AS dropoff_borough, destination.zone AS dropoff_zone
FROM fact_trips
JOIN taxi_zones AS origin ON origin.locationid = pu_zone_sk
LEFT JOIN taxi_zones AS destination ON destination.locationid = do_zone_sk

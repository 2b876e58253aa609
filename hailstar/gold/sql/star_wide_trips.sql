-- uses: fact_trips, dim_date, dim_time, dim_zones
-- uses: dim_vendor, dim_rate_code, dim_payment_type, dim_trip_type
SELECT
    service_type_sk AS service_type,
    first_day.date_key AS pickup_date, first_day.day_of_week_name AS pickup_day_name,
    first_hour.time_slot AS pickup_slot,
    last_day.date_key AS dropoff_date, last_hour.time_slot AS dropoff_slot,
    origin.borough AS pickup_borough, origin.zone_id AS pickup_zone,
    destination.borough AS dropoff_borough, destination.zone_id AS dropoff_zone,
    vendor_description, rate_code_description, payment_type_description, trip_type_description,
    passenger_count, trip_distance, tip_amount, total_amount, trip_duration_seconds
FROM fact_trips
JOIN dim_date AS first_day ON first_day.date_sk = pickup_date_sk
JOIN dim_date AS last_day ON last_day.date_sk = dropoff_date_sk
JOIN dim_time AS first_hour ON first_hour.time_sk = pickup_time_sk
JOIN dim_time AS last_hour ON last_hour.time_sk = dropoff_time_sk
JOIN dim_zones AS origin ON origin.zone_sk = pu_zone_sk
JOIN dim_zones AS destination ON destination.zone_sk = do_zone_sk
LEFT JOIN dim_vendor USING (vendor_sk)
LEFT JOIN dim_rate_code USING (rate_code_sk)
LEFT JOIN dim_payment_type USING (payment_type_sk)
LEFT JOIN dim_trip_type USING (trip_type_sk)

-- uses: typed_trips
SELECT
    strftime(pickup_datetime_utc, '%Y%m%d')::INTEGER AS pickup_date_sk,
    strftime(dropoff_datetime_utc, '%Y%m%d')::INTEGER AS dropoff_date_sk,
    hour(pickup_datetime_utc)::INTEGER AS pickup_time_sk,
    hour(dropoff_datetime_utc)::INTEGER AS dropoff_time_sk,
    (SELECT locationid FROM taxi_zones WHERE locationid = pu_location_id) AS pu_zone_sk,
    (SELECT locationid FROM taxi_zones WHERE locationid = do_location_id) AS do_zone_sk,
    vendor_id AS vendor_sk, rate_code_id AS rate_code_sk, payment_type_id AS payment_type_sk,
    trip_type AS trip_type_sk, service_type AS service_type_sk,
    passenger_count, trip_distance, fare_amount, extra_charge, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, congestion_surcharge, total_amount,
    date_diff('second', pickup_datetime_utc, dropoff_datetime_utc) AS trip_duration_seconds
FROM typed_trips

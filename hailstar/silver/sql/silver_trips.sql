-- uses: typed_trips, code_names
SELECT
    vendor_id, coalesce(vendor.label, 'Other') AS vendor_description,
    rate_code_id, coalesce(rate.label, 'Other') AS rate_code_description,
    payment_type_id, coalesce(payment.label, 'Other') AS payment_type_description,
    pickup_datetime_utc, dropoff_datetime_utc, service_type,
    trip_type, hail.label AS trip_type_description, stored_and_forwarded,
    trip_distance, fare_amount, extra_charge, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, passenger_count, congestion_surcharge,
    pu_location_id, do_location_id,
    origin.borough AS pickup_borough, origin.zone AS pickup_zone,
    destination.borough AS dropoff_borough, destination.zone AS dropoff_zone
FROM typed_trips
LEFT JOIN code_names AS vendor
    ON vendor.code_kind = 'vendor'
    AND vendor.code = if(service_type = 'green', nullif(vendor_id, 7), vendor_id)
LEFT JOIN code_names AS rate ON rate.code_kind = 'rate_code' AND rate.code = rate_code_id
LEFT JOIN code_names AS payment
    ON payment.code_kind = 'payment_type' AND payment.code = payment_type_id
LEFT JOIN code_names AS hail ON hail.code_kind = 'trip_type' AND hail.code = trip_type
LEFT JOIN taxi_zones AS origin ON origin.locationid = pu_location_id
LEFT JOIN taxi_zones AS destination ON destination.locationid = do_location_id

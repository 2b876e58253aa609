-- The valid rows in silver's types. Going through text rounds a double as it is written.
-- uses: judged_trips
SELECT
    service_type, file_year, file_month,
    vendorid AS vendor_id,
    pulocationid AS pu_location_id,
    dolocationid AS do_location_id,
    pickup_datetime AS pickup_datetime_utc,
    dropoff_datetime AS dropoff_datetime_utc,
    if(store_and_fwd_flag IN ('Y', 'N'), store_and_fwd_flag = 'Y', NULL) AS stored_and_forwarded,
    TRY_CAST(round(ratecodeid) AS INTEGER) AS rate_code_id,
    TRY_CAST(round(payment_type) AS INTEGER) AS payment_type_id,
    TRY_CAST(round(trip_type) AS INTEGER) AS trip_type,
    TRY_CAST(round(passenger_count) AS INTEGER) AS passenger_count,
    TRY_CAST(trip_distance::TEXT AS DECIMAL(18, 3)) AS trip_distance,
    TRY_CAST(fare_amount::TEXT AS DECIMAL(18, 3)) AS fare_amount,
    TRY_CAST(extra::TEXT AS DECIMAL(18, 3)) AS extra_charge,
    TRY_CAST(mta_tax::TEXT AS DECIMAL(18, 3)) AS mta_tax,
    TRY_CAST(tip_amount::TEXT AS DECIMAL(18, 3)) AS tip_amount,
    TRY_CAST(tolls_amount::TEXT AS DECIMAL(18, 3)) AS tolls_amount,
    TRY_CAST(improvement_surcharge::TEXT AS DECIMAL(18, 3)) AS improvement_surcharge,
    TRY_CAST(congestion_surcharge::TEXT AS DECIMAL(18, 3)) AS congestion_surcharge,
    TRY_CAST(total_amount::TEXT AS DECIMAL(18, 2)) AS total_amount
FROM judged_trips
WHERE is_valid

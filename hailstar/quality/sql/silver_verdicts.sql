-- Each silver trip with a list of its verdicts: the check, the column, and whether it is flagged.
-- uses: silver_trips
SELECT *, [
    ('not_null', 'vendor_id', vendor_id IS NULL),
    ('not_null', 'rate_code_id', rate_code_id IS NULL),
    ('not_null', 'pu_location_id', pu_location_id IS NULL),
    ('not_null', 'do_location_id', do_location_id IS NULL),
    ('not_null', 'trip_type', trip_type IS NULL),
    ('not_null', 'fare_amount', fare_amount IS NULL),
    ('not_null', 'pickup_datetime_utc', pickup_datetime_utc IS NULL),
    ('not_null', 'dropoff_datetime_utc', dropoff_datetime_utc IS NULL),
    ('non_negative', 'vendor_id', vendor_id < 0),
    ('non_negative', 'rate_code_id', rate_code_id < 0),
    ('non_negative', 'pu_location_id', pu_location_id < 0),
    ('non_negative', 'do_location_id', do_location_id < 0),
    ('non_negative', 'trip_type', trip_type < 0),
    ('non_negative', 'passenger_count', passenger_count < 0),
    ('non_negative', 'trip_distance', trip_distance < 0),
    ('non_negative', 'fare_amount', fare_amount < 0),
    ('non_negative', 'extra_charge', extra_charge < 0),
    ('non_negative', 'mta_tax', mta_tax < 0),
    ('non_negative', 'tip_amount', tip_amount < 0),
    ('non_negative', 'tolls_amount', tolls_amount < 0),
    ('non_negative', 'improvement_surcharge', improvement_surcharge < 0),
    ('non_negative', 'congestion_surcharge', congestion_surcharge < 0),
    ('non_negative', 'total_amount', total_amount < 0),
    ('non_negative', 'airport_fee', NULL),
    ('max_less_than', 'passenger_count', passenger_count > 10),
    ('max_less_than', 'trip_distance', trip_distance > 100),
    ('max_less_than', 'fare_amount', fare_amount > 500),
    ('max_less_than', 'mta_tax', mta_tax > 60),
    ('max_less_than', 'tolls_amount', tolls_amount > 60),
    ('max_less_than', 'improvement_surcharge', improvement_surcharge > 60),
    ('max_less_than', 'airport_fee', NULL),
    ('column_a_lte_column_b', 'pickup_datetime_utc', pickup_datetime_utc > dropoff_datetime_utc),
    ('max_timestamp_lte_fixed', 'pickup_datetime_utc', pickup_datetime_utc > '2025-08-31'),
    ('max_timestamp_lte_fixed', 'dropoff_datetime_utc', dropoff_datetime_utc > '2025-08-31'),
    ('min_timestamp_gte_fixed', 'pickup_datetime_utc', pickup_datetime_utc < '2015-01-01'),
    ('min_timestamp_gte_fixed', 'dropoff_datetime_utc', dropoff_datetime_utc < '2015-01-01')
]::STRUCT(check_name TEXT, column_name TEXT, flagged BOOLEAN)[] AS verdicts
FROM silver_trips

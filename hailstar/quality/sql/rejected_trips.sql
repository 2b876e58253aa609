-- uses: judged_trips
WITH tested AS (
    SELECT *, service_type = 'green' AS is_green, [
        ('vendorid', vendorid < 0, false),
        ('ratecodeid', ratecodeid < 0, false),
        ('pulocationid', pulocationid < 0, false),
        ('dolocationid', dolocationid < 0, false),
        ('extra', extra < 0, false),
        ('tip_amount', tip_amount < 0, false),
        ('total_amount', total_amount < 0, false),
        ('congestion_surcharge', is_green AND congestion_surcharge < 0, false),
        ('trip_type', is_green AND trip_type <> trip_type, false),
        ('fare_amount', fare_amount < 0, fare_amount > if(is_green, 500, 150)),
        ('trip_distance', trip_distance < 0, trip_distance > 100),
        ('passenger_count', passenger_count < 0, passenger_count > if(is_green, 10, 7)),
        ('mta_tax', mta_tax < 0, mta_tax > if(is_green, 60, 50)),
        ('tolls_amount', tolls_amount < 0, tolls_amount > if(is_green, 60, 10)),
        (
            'improvement_surcharge',
            improvement_surcharge < 0,
            improvement_surcharge > if(is_green, 60, 10)
        ),
        (
            'pickup_datetime',
            if(is_green, pickup_datetime <= '2015-01-01', pickup_datetime < '2015-01-01'),
            pickup_datetime >= '2025-09-01'
        ),
        (
            'dropoff_datetime',
            if(is_green, dropoff_datetime <= '2015-01-01', dropoff_datetime < '2015-01-01'),
            dropoff_datetime >= '2025-09-01'
        )
    ]::STRUCT(name TEXT, low BOOLEAN, high BOOLEAN)[] AS tests
    FROM judged_trips
    WHERE NOT is_valid
)
SELECT
    service_type, file_year, file_month, vendorid, pickup_datetime, dropoff_datetime, ratecodeid,
    pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, trip_type,
    array_to_string(list_sort([
        test.name
            || CASE WHEN test.low IS NULL THEN ':null' WHEN test.low THEN ':low' ELSE ':high' END
        FOR test IN tests IF test.low IS NULL OR test.low OR test.high
    ]), ',') AS reasons
FROM tested

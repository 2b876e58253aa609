-- The raw rows of both services under shared names, each with whether it is valid.
SELECT
    'yellow' AS service_type,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    airport_fee AS service_fee,
    CAST(NULL AS DOUBLE) AS trip_type,
    * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, airport_fee),
    coalesce(
        tpep_pickup_datetime >= '2015-01-01' AND tpep_pickup_datetime < '2025-09-01'
        AND tpep_dropoff_datetime >= '2015-01-01' AND tpep_dropoff_datetime < '2025-09-01'
        AND vendorid >= 0 AND ratecodeid >= 0 AND pulocationid >= 0 AND dolocationid >= 0
        AND extra >= 0 AND tip_amount >= 0 AND total_amount >= 0
        AND fare_amount BETWEEN 0 AND 150 AND trip_distance BETWEEN 0 AND 100
        AND passenger_count BETWEEN 0 AND 7 AND mta_tax BETWEEN 0 AND 50
        AND tolls_amount BETWEEN 0 AND 10 AND improvement_surcharge BETWEEN 0 AND 10,
        false
    ) AS is_valid
FROM yellow_trips
UNION ALL BY NAME
SELECT
    'green' AS service_type,
    lpep_pickup_datetime AS pickup_datetime,
    lpep_dropoff_datetime AS dropoff_datetime,
    ehail_fee AS service_fee,
    * EXCLUDE (lpep_pickup_datetime, lpep_dropoff_datetime, ehail_fee),
    coalesce(
        lpep_pickup_datetime > '2015-01-01' AND lpep_pickup_datetime < '2025-09-01'
        AND lpep_dropoff_datetime > '2015-01-01' AND lpep_dropoff_datetime < '2025-09-01'
        AND vendorid >= 0 AND ratecodeid >= 0 AND pulocationid >= 0 AND dolocationid >= 0
        AND extra >= 0 AND tip_amount >= 0 AND total_amount >= 0 AND congestion_surcharge >= 0
        AND fare_amount BETWEEN 0 AND 500 AND trip_distance BETWEEN 0 AND 100
        AND passenger_count BETWEEN 0 AND 10 AND mta_tax BETWEEN 0 AND 60
        AND tolls_amount BETWEEN 0 AND 60 AND improvement_surcharge BETWEEN 0 AND 60
        AND trip_type IS NOT NULL,
        false
    ) AS is_valid
FROM green_trips

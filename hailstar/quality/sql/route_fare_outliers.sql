-- Quartiles of whole thousandths are multiples of a quarter, which doubles hold exactly.
-- uses: typed_trips
WITH compared AS (
    SELECT
        service_type, vendor_id, pickup_datetime_utc, pu_location_id, do_location_id,
        trip_distance, fare_amount,
        quantile_cont((fare_amount * 1000)::BIGINT, [0.25, 0.75]) OVER (
            PARTITION BY year(pickup_datetime_utc), pu_location_id, do_location_id
        )::DECIMAL(15, 2)[] AS quartiles
    FROM typed_trips
)
SELECT
    * EXCLUDE (quartiles),
    (quartiles[1] * 0.001)::DECIMAL(20, 5) AS fare_q1,
    (quartiles[2] * 0.001)::DECIMAL(20, 5) AS fare_q3,
    if(fare_amount < fare_q1, 'low', 'high') AS side
FROM compared
WHERE greatest(fare_q1 - fare_amount, fare_amount - fare_q3) > 1.5 * (fare_q3 - fare_q1)

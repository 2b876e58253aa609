-- uses: judged_trips, typed_trips
WITH refunds AS (
    SELECT
        service_type, vendorid AS vendor_id,
        pickup_datetime AS pickup_datetime_utc, dropoff_datetime AS dropoff_datetime_utc,
        pulocationid AS pu_location_id, dolocationid AS do_location_id,
        -try_cast(total_amount::VARCHAR AS DECIMAL(18, 2)) AS total_amount,
        max(file_year * 12 + file_month) AS last_refunded
    FROM judged_trips
    WHERE judged_trips.total_amount < 0
    GROUP BY ALL
), charges AS (
    SELECT
        service_type, pickup_datetime_utc, total_amount, last_refunded,
        (vendor_id, dropoff_datetime_utc, pu_location_id, do_location_id) AS ride,
        file_year * 12 + file_month AS filed,
        row_number() OVER (
            PARTITION BY service_type, pickup_datetime_utc, ride, total_amount ORDER BY filed
        ) AS copy_number
    FROM typed_trips NATURAL LEFT JOIN refunds
    WHERE total_amount > 0
), booked AS (
    SELECT
        *,
        last_refunded IS NULL OR (copy_number > 1 AND filed > last_refunded) AS stands,
        CASE
            WHEN last_refunded IS NOT NULL AND copy_number = 1 THEN 'refunded'
            WHEN stands AND 1 = row_number() OVER (
                PARTITION BY service_type, pickup_datetime_utc, ride
                ORDER BY filed DESC, stands DESC, total_amount DESC
            ) THEN 'net'
            ELSE 'resent'
        END AS account
    FROM charges
)
SELECT
    strftime(pickup_datetime_utc, '%Y-%m') AS year_month_key,
    service_type,
    sum(total_amount)::DECIMAL(28, 2) AS gross_revenue,
    sum(if(account = 'resent', total_amount, 0))::DECIMAL(28, 2) AS resent_revenue,
    sum(if(account = 'refunded', total_amount, 0))::DECIMAL(28, 2) AS refunded_revenue,
    sum(if(account = 'net', total_amount, 0))::DECIMAL(28, 2) AS net_revenue
FROM booked
GROUP BY ALL

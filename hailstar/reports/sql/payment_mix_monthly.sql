-- uses: typed_trips
SELECT
    strftime(pickup_datetime_utc, '%Y-%m') AS year_month_key,
    service_type,
    count(*) FILTER (payment_type_id = 0) AS flex_trips,
    count(*) FILTER (payment_type_id = 1) AS card_trips,
    count(*) FILTER (payment_type_id = 2) AS cash_trips,
    count(*) FILTER (payment_type_id = 3) AS no_charge_trips,
    count(*) FILTER (payment_type_id = 4) AS dispute_trips,
    count(*) FILTER (payment_type_id = 5) AS unknown_trips,
    count(*) FILTER (payment_type_id = 6) AS voided_trips,
    count(*) FILTER (coalesce(payment_type_id, -1) NOT BETWEEN 0 AND 6) AS other_trips,
    count(*) AS total_trips,
    card_trips / total_trips AS card_share
FROM typed_trips
GROUP BY year_month_key, service_type

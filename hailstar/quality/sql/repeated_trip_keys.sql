-- uses: silver_trips
SELECT
    service_type, vendor_id, pickup_datetime_utc, dropoff_datetime_utc,
    pu_location_id, do_location_id,
    count(*) AS copies,
    count(DISTINCT silver_trips) AS versions,
    min(total_amount) AS min_total_amount,
    max(total_amount) AS max_total_amount
FROM silver_trips
GROUP BY ALL
HAVING copies > 1

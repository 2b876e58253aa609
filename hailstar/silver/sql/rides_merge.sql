-- uses: typed_trips
SELECT
    service_type, vendor_id, pickup_datetime_utc, dropoff_datetime_utc,
    pu_location_id, do_location_id, fare_amount, tip_amount, total_amount,
    min(printf('%04d-%02d', file_year, file_month)) OVER ride AS first_file,
    max(printf('%04d-%02d', file_year, file_month)) OVER ride AS last_file
FROM typed_trips
WINDOW ride AS (
    PARTITION BY service_type, vendor_id, pickup_datetime_utc, dropoff_datetime_utc,
        pu_location_id, do_location_id
)
QUALIFY 1 = row_number() OVER (
    ride ORDER BY file_year DESC, file_month DESC, total_amount DESC, tip_amount DESC, fare_amount DESC
)

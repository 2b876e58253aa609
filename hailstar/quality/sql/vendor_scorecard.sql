-- uses: judged_trips
SELECT
    service_type, file_year, vendorid,
    count(*) AS raw_rows,
    count(*) FILTER (is_valid) AS valid_rows,
    valid_rows / raw_rows AS valid_share,
    count(*) FILTER (is_valid AND store_and_fwd_flag = 'Y') AS forwarded_rows,
    count(*) FILTER (is_valid AND trip_distance = 0) AS no_distance_rows,
    count(*) FILTER (is_valid AND dropoff_datetime <= pickup_datetime) AS no_duration_rows
FROM judged_trips
GROUP BY service_type, file_year, vendorid

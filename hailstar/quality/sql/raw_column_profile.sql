-- uses: judged_trips
WITH numbers AS (
    SELECT service_type, file_year, COLUMNS(* EXCLUDE (
        service_type, file_year, file_month, is_valid,
        pickup_datetime, dropoff_datetime, store_and_fwd_flag
    ))::DOUBLE
    FROM judged_trips
)
SELECT
    service_type, file_year,
    replace(name, 'service_fee', if(service_type = 'green', 'ehail_fee', 'airport_fee'))
        AS column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (isnan(value)) AS nan_count,
    count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) FILTER (NOT isnan(value)) AS distinct_count,
    min(value) FILTER (NOT isnan(value)) AS min_value,
    max(value) FILTER (NOT isnan(value)) AS max_value
FROM numbers
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (service_type, file_year))))
WHERE service_type = 'green' OR name <> 'trip_type'
GROUP BY ALL

-- uses: judged_trips
SELECT
    service_type, file_year, file_month,
    count(*) AS raw_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    rejected_rows / raw_rows AS rejected_share,
    10 * rejected_rows > raw_rows AS alert
FROM judged_trips
GROUP BY service_type, file_year, file_month

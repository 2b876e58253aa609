-- uses: judged_trips
SELECT
    service_type, file_year, file_month,
    date_diff('month', pickup_datetime, make_date(file_year, file_month, 1))::INTEGER
        AS months_late,
    count(*) AS total_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY service_type, file_year, file_month) AS file_share
FROM judged_trips
GROUP BY service_type, file_year, file_month, months_late

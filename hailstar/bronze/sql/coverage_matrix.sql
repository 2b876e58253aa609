-- uses: judged_trips
WITH expected AS (
    SELECT
        service_type,
        unnest(generate_series(DATE '2015-01-01', DATE '2025-08-01', INTERVAL 1 MONTH)) AS first_day
    FROM (VALUES ('yellow'), ('green')) AS services (service_type)
),
months AS (
    SELECT expected.service_type, strftime(first_day, '%Y-%m') AS label, count(file_year) AS found
    FROM expected
    LEFT JOIN judged_trips
        ON judged_trips.service_type = expected.service_type
        AND file_year = year(first_day) AND file_month = month(first_day)
    GROUP BY ALL
)
SELECT
    service_type,
    min(label) FILTER (found > 0) AS first_month,
    max(label) FILTER (found > 0) AS last_month,
    count(*)::INTEGER AS months_expected,
    (count(*) FILTER (found > 0))::INTEGER AS months_present,
    sum(found)::BIGINT AS total_rows,
    coalesce(string_agg(label, ',' ORDER BY label) FILTER (found = 0), '') AS missing_months
FROM months
GROUP BY service_type

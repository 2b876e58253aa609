-- uses: silver_verdicts
SELECT
    'silver_' || service_type AS model, column_name, check_name,
    if(check_name = 'max_less_than', 'warn', 'error') AS severity,
    if(column_name = 'airport_fee', NULL, count(*) FILTER (flagged)) AS failures,
    CASE WHEN failures > 0 THEN severity WHEN failures = 0 THEN 'pass' ELSE 'missing_column' END
        AS status
FROM (SELECT service_type, unnest(verdicts, recursive := true) FROM silver_verdicts)
WHERE service_type = 'green' OR column_name <> 'trip_type'
GROUP BY service_type, column_name, check_name

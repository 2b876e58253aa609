-- uses: silver_verdicts
SELECT
    check_name, column_name, if(check_name = 'max_less_than', 'warn', 'error') AS severity,
    * EXCLUDE (check_name, column_name, flagged)
FROM (SELECT * EXCLUDE (verdicts), unnest(verdicts, recursive := true) FROM silver_verdicts)
WHERE flagged AND (service_type = 'green' OR column_name <> 'trip_type')

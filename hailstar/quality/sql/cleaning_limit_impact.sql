-- uses: rejected_trips
SELECT
    service_type, file_year,
    split_part(reason, ':', 1) AS column_name,
    split_part(reason, ':', 2) AS fault,
    count(*) AS failing_rows,
    count(*) FILTER (reason = reasons) AS sole_reason_rows,
    coalesce(
        sum(TRY_CAST(total_amount::TEXT AS DECIMAL(18, 2))) FILTER (reason = reasons), 0
    )::DECIMAL(28, 2) AS sole_reason_revenue
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM rejected_trips)
GROUP BY ALL

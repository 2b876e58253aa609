-- uses: judged_trips, code_names
WITH codes AS (
    SELECT service_type, 'vendor' AS code_kind, vendorid AS code FROM judged_trips
    UNION ALL
    SELECT service_type, 'rate_code', TRY_CAST(round(ratecodeid) AS BIGINT) FROM judged_trips
    UNION ALL
    SELECT service_type, 'payment_type', TRY_CAST(round(payment_type) AS BIGINT) FROM judged_trips
    UNION ALL
    SELECT 'green', 'trip_type', TRY_CAST(round(trip_type) AS BIGINT) FROM green_trips
)
SELECT
    service_type, code_kind, code,
    CASE
        WHEN code_kind = 'trip_type' THEN label
        WHEN service_type = 'green' AND label = 'Helix' THEN 'Other'
        ELSE coalesce(label, 'Other')
    END AS label,
    count(*) AS total_trips
FROM codes LEFT JOIN code_names USING (code_kind, code)
GROUP BY ALL

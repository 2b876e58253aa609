-- uses: judged_trips
WITH amounts AS (
    SELECT *, [total_amount] || [-coalesce(charge, 0) FOR charge IN [
        fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, congestion_surcharge, service_fee
    ]] AS terms
    FROM judged_trips
),
differences AS (
    SELECT *, if(
        list_bool_and([coalesce(abs(term) < 1e16, false) FOR term IN terms]),
        list_sum([TRY_CAST(term::TEXT AS DECIMAL(18, 2)) FOR term IN terms]),
        NULL
    ) AS difference
    FROM amounts
)
SELECT
    service_type, file_year, file_month, vendorid,
    count(*) FILTER (difference IS NULL) AS unchecked_rows,
    count(*) FILTER (difference = 0) AS matching_rows,
    count(*) FILTER (difference <> 0) AS mismatched_rows,
    coalesce(sum(difference), 0)::DECIMAL(28, 2) AS net_difference
FROM differences
GROUP BY ALL

-- uses: judged_trips
WITH rides AS (
    SELECT
        service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
        abs(TRY_CAST(total_amount::TEXT AS DECIMAL(18, 2))) AS amount,
        count(*) FILTER (total_amount > 0) AS charges,
        count(*) FILTER (total_amount < 0) AS reversals
    FROM judged_trips
    GROUP BY ALL
)
SELECT
    *,
    least(charges, reversals) AS matched,
    (matched * amount::DECIMAL(28, 2))::DECIMAL(28, 2) AS cancelled_amount
FROM rides
WHERE amount > 0 AND reversals > 0

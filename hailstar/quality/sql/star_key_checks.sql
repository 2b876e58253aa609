-- uses: fact_trips, dim_date, dim_time, dim_zones, dim_vendor
-- uses: dim_rate_code, dim_payment_type, dim_trip_type, dim_service_type
WITH members AS (
    SELECT 'dim_date' AS dimension, date_sk::TEXT AS member FROM dim_date
    UNION ALL SELECT 'dim_time', time_sk::TEXT FROM dim_time
    UNION ALL SELECT 'dim_zones', zone_sk::TEXT FROM dim_zones
    UNION ALL SELECT 'dim_vendor', vendor_sk::TEXT FROM dim_vendor
    UNION ALL SELECT 'dim_rate_code', rate_code_sk::TEXT FROM dim_rate_code
    UNION ALL SELECT 'dim_payment_type', payment_type_sk::TEXT FROM dim_payment_type
    UNION ALL SELECT 'dim_trip_type', trip_type_sk::TEXT FROM dim_trip_type
    UNION ALL SELECT 'dim_service_type', service_type_sk FROM dim_service_type
),
listed AS (SELECT *, count(*) AS times FROM members WHERE member IS NOT NULL GROUP BY ALL),
used AS (
    SELECT
        fact_column, member,
        CASE
            WHEN fact_column LIKE '%date_sk' THEN 'dim_date'
            WHEN fact_column LIKE '%time_sk' THEN 'dim_time'
            WHEN fact_column LIKE '%zone_sk' THEN 'dim_zones'
            ELSE 'dim_' || replace(fact_column, '_sk', '')
        END AS dimension
    FROM (SELECT COLUMNS('_sk$')::TEXT FROM fact_trips)
    UNPIVOT INCLUDE NULLS (member FOR fact_column IN (COLUMNS(*)))
),
sizes AS (
    SELECT dimension, count(*) AS key_count, count(*) FILTER (times > 1) AS repeated
    FROM listed GROUP BY dimension
)
SELECT
    fact_column, dimension,
    count(*) FILTER (member IS NULL) AS null_rows,
    count(member) FILTER (times IS NULL) AS orphan_rows,
    count(times) AS matched_rows,
    coalesce(max(repeated), 0) AS repeated_keys,
    coalesce(max(key_count), 0) - count(DISTINCT member) FILTER (times > 0) AS unused_keys
FROM used LEFT JOIN listed USING (dimension, member) LEFT JOIN sizes USING (dimension)
GROUP BY fact_column, dimension

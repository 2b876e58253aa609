WITH sides AS (
    SELECT * RENAME (file_year AS source_year, file_month AS source_month), true AS in_file
    FROM green_trips
    UNION ALL BY NAME
    SELECT * EXCLUDE (run_id, ingest_ts, source_bytes, source_path), false AS in_file
    FROM green_bronze
),
records AS (
    SELECT
        * EXCLUDE (in_file),
        count(*) FILTER (in_file) AS filed,
        count(*) FILTER (NOT in_file) AS held
    FROM sides
    GROUP BY ALL
)
SELECT
    source_year, source_month,
    CASE
        WHEN sum(held) = 0 THEN 'loaded'
        WHEN sum(filed) = 0 THEN 'no_source'
        WHEN bool_and(filed = held) THEN 'kept'
        ELSE 'reloaded'
    END AS action,
    sum(held)::BIGINT AS rows_before,
    if(sum(filed) = 0, sum(held), sum(filed))::BIGINT AS rows_after
FROM records
GROUP BY source_year, source_month

SELECT
    source_year, source_month,
    count(*) AS bronze_rows,
    count(*) FILTER (place = 1) AS batches,
    (sum(source_bytes) FILTER (place = 1))::BIGINT AS total_bytes,
    min(ingest_ts) AS first_ingest_ts,
    max(ingest_ts) AS last_ingest_ts
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY source_year, source_month, run_id, ingest_ts, source_bytes
    ) AS place
    FROM green_bronze
)
GROUP BY ALL

WITH batches AS (
    SELECT
        source_year, source_month, ingest_ts, count(*) AS batch_rows,
        ingest_ts - INTERVAL 1 HOUR > lag(ingest_ts) OVER (
            PARTITION BY source_year, source_month ORDER BY ingest_ts
        ) AS opens_load
    FROM green_bronze
    GROUP BY source_year, source_month, ingest_ts
),
numbered AS (
    SELECT *, count(*) FILTER (opens_load) OVER (
        PARTITION BY source_year, source_month ORDER BY ingest_ts
    ) AS load_no
    FROM batches
),
sized AS (
    SELECT *, sum(batch_rows) OVER (PARTITION BY source_year, source_month, load_no) AS load_rows
    FROM numbered
),
kept AS (
    SELECT * FROM sized
    QUALIFY rank() OVER (
        PARTITION BY source_year, source_month ORDER BY load_rows DESC, load_no DESC
    ) = 1
)
SELECT * FROM green_bronze SEMI JOIN kept USING (source_year, source_month, ingest_ts)

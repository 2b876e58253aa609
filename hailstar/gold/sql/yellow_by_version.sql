-- The yellow rows of every published state. Cleaning carries file_year along, so the state's
-- version takes its place.
WITH versions AS (
    SELECT 0 AS version, NULL::TIMESTAMP AS as_of
    UNION SELECT dense_rank() OVER (ORDER BY issued_at), issued_at FROM yellow_reissues
), deliveries AS (
    SELECT * FROM yellow_trips UNION ALL BY NAME SELECT * FROM yellow_reissues
)
SELECT deliveries.* REPLACE (version AS file_year)
FROM deliveries JOIN versions ON issued_at IS NULL OR issued_at <= as_of
QUALIFY issued_at IS NOT DISTINCT FROM
    max(issued_at) OVER (PARTITION BY version, deliveries.file_year, file_month)

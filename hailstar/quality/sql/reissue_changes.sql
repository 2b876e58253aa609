WITH issues AS (
    SELECT
        *, lag(issued_at) OVER (PARTITION BY file_year, file_month ORDER BY issued_at) AS previous
    FROM (SELECT DISTINCT file_year, file_month, issued_at FROM yellow_reissues)
),
predecessors AS (
    SELECT versions.* REPLACE (issues.issued_at AS issued_at)
    FROM (SELECT * FROM yellow_reissues UNION ALL BY NAME SELECT * FROM yellow_trips) AS versions
    JOIN issues
        ON versions.file_year = issues.file_year AND versions.file_month = issues.file_month
        AND versions.issued_at IS NOT DISTINCT FROM issues.previous
),
fates AS (
    SELECT *, 'unchanged' AS fate FROM (FROM predecessors INTERSECT ALL FROM yellow_reissues)
    UNION ALL SELECT *, 'removed' FROM (FROM predecessors EXCEPT ALL FROM yellow_reissues)
    UNION ALL SELECT *, 'added' FROM (FROM yellow_reissues EXCEPT ALL FROM predecessors)
)
SELECT
    file_year, file_month, issued_at,
    count(*) FILTER (fate <> 'added') AS rows_before,
    count(*) FILTER (fate <> 'removed') AS rows_after,
    count(*) FILTER (fate = 'unchanged') AS unchanged_rows,
    count(*) FILTER (fate = 'removed') AS removed_rows,
    count(*) FILTER (fate = 'added') AS added_rows
FROM fates
GROUP BY ALL

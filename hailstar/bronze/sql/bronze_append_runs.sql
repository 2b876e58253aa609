SELECT
    file_year AS source_year, file_month AS source_month,
    count(*) AS bronze_rows,
    count(DISTINCT coalesce(issued_at::TEXT, 'first load')) AS runs
FROM (SELECT * FROM yellow_trips UNION ALL BY NAME SELECT * FROM yellow_reissues)
GROUP BY ALL

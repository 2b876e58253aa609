-- The yellow rows that hold once every reissued month is replaced by its newest issue.
SELECT *
FROM (SELECT * FROM yellow_trips UNION ALL BY NAME SELECT * FROM yellow_reissues)
QUALIFY issued_at IS NOT DISTINCT FROM max(issued_at) OVER (PARTITION BY file_year, file_month)

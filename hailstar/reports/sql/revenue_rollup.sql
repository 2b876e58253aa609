-- uses: placed_trips
SELECT
    CASE grouping(year, month, borough, pu_zone_sk)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' WHEN 7 THEN 'year' ELSE 'all'
    END AS level,
    year, month, borough, pu_zone_sk,
    count(*) AS total_trips,
    sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
    sum(tip_amount)::DECIMAL(28, 3) AS total_tips
FROM (SELECT *, month(trip_date)::INTEGER AS month FROM placed_trips)
GROUP BY ROLLUP (year, month, borough, pu_zone_sk)
HAVING count(*) > 0

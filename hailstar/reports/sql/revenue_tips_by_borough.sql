-- uses: placed_trips
SELECT
    year_month_key, borough,
    sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
    sum(tip_amount)::DECIMAL(28, 3) AS total_tips,
    100 * total_tips::DOUBLE / nullif(sum(fare_amount)::DOUBLE, 0) AS tip_percentage
FROM placed_trips
GROUP BY year_month_key, borough
ORDER BY year_month_key, borough

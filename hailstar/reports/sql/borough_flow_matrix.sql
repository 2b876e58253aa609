-- uses: placed_trips
SELECT
    year, borough AS pickup_borough, dropoff_borough,
    count(*) AS total_trips,
    sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY year, borough) AS origin_share
FROM placed_trips
WHERE do_zone_sk IS NOT NULL
GROUP BY year, borough, dropoff_borough

-- uses: placed_trips
WITH routes AS (
    SELECT year, pu_zone_sk, do_zone_sk, sum(total_amount)::DECIMAL(28, 2) AS total_revenue
    FROM placed_trips
    WHERE do_zone_sk IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (rank() OVER best_first)::INTEGER AS rank,
    (sum(total_revenue) OVER best_first)::DOUBLE
        / nullif(sum(total_revenue) OVER (PARTITION BY year), 0)::DOUBLE AS cumulative_share
FROM routes
WINDOW best_first AS (PARTITION BY year ORDER BY total_revenue DESC)

-- uses: revenue_tips_by_borough
WITH months AS (SELECT *, (year_month_key || '-01')::DATE AS first_day FROM revenue_tips_by_borough)
SELECT
    this.year_month_key, this.borough, this.total_revenue,
    100 * (this.total_revenue - last_month.total_revenue)::DOUBLE
        / nullif(last_month.total_revenue, 0)::DOUBLE AS month_growth_pct,
    100 * (this.total_revenue - last_year.total_revenue)::DOUBLE
        / nullif(last_year.total_revenue, 0)::DOUBLE AS year_growth_pct
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.borough IS NOT DISTINCT FROM this.borough
    AND last_month.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.borough IS NOT DISTINCT FROM this.borough
    AND last_year.first_day = this.first_day - INTERVAL 1 YEAR

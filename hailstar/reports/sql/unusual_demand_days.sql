-- uses: daily_demand_trend
WITH lookbacks AS (
    SELECT borough, trip_date, total_trips, trip_date - 7 * unnest(range(1, 9))::INTEGER AS earlier
    FROM daily_demand_trend
),
baselines AS (
    SELECT today.borough, today.trip_date, today.total_trips, median(past.total_trips) AS baseline
    FROM lookbacks AS today
    JOIN daily_demand_trend AS past
        ON past.borough IS NOT DISTINCT FROM today.borough AND past.trip_date = today.earlier
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT *, if(total_trips > baseline, 'spike', 'drop') AS direction
FROM baselines
WHERE baseline > 0 AND total_trips NOT BETWEEN baseline / 2 AND baseline * 2

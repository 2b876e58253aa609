-- uses: placed_trips
WITH leaving AS (
    SELECT pu_zone_sk AS zone_sk, pickup_time_sk AS hour_of_day, count(*) AS trips
    FROM placed_trips WHERE do_zone_sk IS NOT NULL GROUP BY ALL
),
arriving AS (
    SELECT do_zone_sk AS zone_sk, dropoff_time_sk AS hour_of_day, count(*) AS trips
    FROM placed_trips WHERE do_zone_sk IS NOT NULL GROUP BY ALL
)
SELECT
    zone_sk, hour_of_day,
    coalesce(leaving.trips, 0) AS pickups,
    coalesce(arriving.trips, 0) AS dropoffs,
    dropoffs - pickups AS net_inflow,
    sum(net_inflow) OVER (PARTITION BY zone_sk ORDER BY hour_of_day)::BIGINT AS cumulative_inflow
FROM leaving FULL JOIN arriving USING (zone_sk, hour_of_day)

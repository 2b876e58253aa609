-- uses: typed_trips, dim_zones
WITH zone_years AS (
    SELECT *, unnest((SELECT list(DISTINCT year(pickup_datetime_utc)) FROM typed_trips)) AS year
    FROM dim_zones
)
SELECT
    zone_sk, year::INTEGER AS year, borough, zone_id,
    count(*) FILTER (service_type = 'yellow') AS yellow_trips,
    count(*) FILTER (service_type = 'green') AS green_trips,
    green_trips / nullif(count(service_type), 0) AS green_share
FROM zone_years
LEFT JOIN typed_trips ON pu_location_id = zone_sk AND year(pickup_datetime_utc) = zone_years.year
GROUP BY zone_sk, zone_years.year, borough, zone_id

-- uses: fact_trips
WITH RECURSIVE favourites AS (
    SELECT pu_zone_sk AS zone_sk, do_zone_sk AS main_destination_sk
    FROM fact_trips
    WHERE pu_zone_sk <> do_zone_sk
    GROUP BY pu_zone_sk, do_zone_sk
    QUALIFY row_number() OVER (PARTITION BY pu_zone_sk ORDER BY count(*) DESC, do_zone_sk) = 1
),
links AS (
    SELECT zone_sk AS here, main_destination_sk AS there FROM favourites
    UNION ALL SELECT main_destination_sk, zone_sk FROM favourites
),
reach AS (
    SELECT locationid AS zone_sk, locationid AS here FROM taxi_zones
    UNION SELECT zone_sk, there FROM reach JOIN links USING (here)
)
SELECT zone_sk, main_destination_sk, min(here) AS catchment_id, count(*) AS catchment_zones
FROM reach LEFT JOIN favourites USING (zone_sk)
GROUP BY ALL

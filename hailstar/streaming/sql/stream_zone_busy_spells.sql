-- uses: typed_trips
WITH pickups AS (
    SELECT
        pu_location_id, pickup_datetime_utc AS pickup,
        pickup - INTERVAL 15 MINUTE > lag(pickup) OVER (PARTITION BY pu_location_id ORDER BY pickup)
            AS opens_spell
    FROM typed_trips
),
numbered AS (
    SELECT
        *, count(*) FILTER (opens_spell) OVER (PARTITION BY pu_location_id ORDER BY pickup) AS spell
    FROM pickups
)
SELECT
    pu_location_id, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS total_trips
FROM numbered
GROUP BY pu_location_id, spell

SELECT locationid AS zone_sk, borough, zone AS zone_id FROM taxi_zones WHERE locationid IS NOT NULL

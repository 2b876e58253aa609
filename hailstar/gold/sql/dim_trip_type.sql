-- uses: silver_trips
SELECT trip_type AS trip_type_sk, trip_type_description FROM silver_trips GROUP BY ALL

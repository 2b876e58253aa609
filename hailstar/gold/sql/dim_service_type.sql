-- uses: typed_trips
SELECT service_type AS service_type_sk FROM typed_trips GROUP BY ALL

-- uses: silver_trips
SELECT * FROM silver_trips WHERE service_type = 'green'

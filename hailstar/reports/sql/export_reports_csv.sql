-- uses: duration_percentiles
SELECT row_number() OVER (ORDER BY p90_duration_seconds DESC, pu_zone_sk) AS record_no, *
FROM duration_percentiles

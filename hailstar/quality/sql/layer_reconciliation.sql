-- uses: rejected_trips, typed_trips
WITH fates AS (
    SELECT
        service_type, file_year, file_month,
        CASE
            WHEN reasons LIKE '%:null%' THEN 'null'
            WHEN replace(reasons, 'datetime:', '') LIKE '%:low%' THEN 'negative'
            WHEN replace(reasons, 'datetime:', '') LIKE '%:high%' THEN 'over_cap'
            ELSE 'out_of_period'
        END AS fate
    FROM rejected_trips
    UNION ALL
    SELECT
        service_type, file_year, file_month,
        if(
            pu_location_id IN (SELECT locationid FROM taxi_zones)
            AND do_location_id IN (SELECT locationid FROM taxi_zones),
            'listed', 'unlisted'
        )
    FROM typed_trips
)
SELECT
    service_type, file_year, file_month,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'null') AS dropped_null,
    count(*) FILTER (fate = 'negative') AS dropped_negative,
    count(*) FILTER (fate = 'over_cap') AS dropped_over_cap,
    count(*) FILTER (fate = 'out_of_period') AS dropped_out_of_period,
    count(*) FILTER (fate IN ('listed', 'unlisted')) AS silver_rows,
    count(*) FILTER (fate = 'unlisted') AS unlisted_zone_rows
FROM fates
GROUP BY ALL

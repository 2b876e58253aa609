-- uses: silver_trips
SELECT
    vendor_id AS vendor_sk,
    coalesce(max(nullif(vendor_description, 'Other')), 'Other') AS vendor_description
FROM silver_trips
GROUP BY vendor_id

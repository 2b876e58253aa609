-- uses: current_yellow
SELECT * RENAME (file_year AS source_year, file_month AS source_month) FROM current_yellow

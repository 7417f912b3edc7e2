-- uses: zone_date_raw
SELECT *, trip_mode || '_zone_date_2025.parquet' AS file_name FROM zone_date_raw

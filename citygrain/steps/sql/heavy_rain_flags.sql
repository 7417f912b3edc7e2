-- uses: sanitized_records
SELECT row_no, prcp, heavy_rain_day FROM sanitized_records WHERE row_no IS NOT NULL

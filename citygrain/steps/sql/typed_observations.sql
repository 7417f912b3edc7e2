-- uses: weather_records
SELECT * EXCLUDE (response_no, record_pos) FROM weather_records WHERE row_no IS NOT NULL

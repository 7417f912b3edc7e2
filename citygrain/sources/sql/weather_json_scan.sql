-- uses: weather_records
SELECT * EXCLUDE (row_no) FROM weather_records WHERE response_no IS NOT NULL

-- uses: sanitized_records
SELECT * EXCLUDE (row_no, response_no, record_pos), row_no, count(*) OVER station_day AS versions
FROM sanitized_records
WHERE row_no IS NOT NULL AND date IS NOT NULL
WINDOW station_day AS (PARTITION BY station, date)
QUALIFY row_no = max(row_no) OVER station_day

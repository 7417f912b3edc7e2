-- uses: sanitized_records
SELECT * EXCLUDE (row_no, response_no, record_pos)
FROM sanitized_records
WHERE row_no IS NOT NULL AND date IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY station, date)

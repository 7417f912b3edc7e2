-- uses: sanitized_records
SELECT * EXCLUDE (row_no, response_no, record_pos, station)
FROM sanitized_records
WHERE row_no IS NOT NULL AND station = 'USW00094728' AND (year(date) = 2025 OR date IS NULL)
QUALIFY row_no = max(row_no) OVER (PARTITION BY date)

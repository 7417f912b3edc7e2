-- uses: sanitized_records
SELECT * EXCLUDE (row_no, response_no, record_pos), response_no
FROM sanitized_records
WHERE station IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, date
                           ORDER BY response_no DESC NULLS LAST, record_pos DESC, row_no DESC) = 1

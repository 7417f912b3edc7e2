-- uses: sanitized_records
SELECT row_no, temp_avg, pleasant_temp_day FROM sanitized_records WHERE row_no IS NOT NULL

-- uses: sanitized_records
SELECT row_no, tmax, tmin, temp_avg FROM sanitized_records WHERE row_no IS NOT NULL

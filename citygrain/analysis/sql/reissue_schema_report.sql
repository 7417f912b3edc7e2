-- uses: reissue_cells
SELECT trip_mode, file_month, source_column, target_column,
       count(*) AS records, count(*) - count(text) AS null_values,
       count(text) FILTER (CASE WHEN target_column LIKE '%datetime' THEN moment IS NULL
                                WHEN target_column IS NOT NULL THEN number IS NULL END) AS unparsed_values,
       count(*) FILTER (target_column LIKE '%location_id' AND number <> floor(number)) AS fractional_values
FROM reissue_cells
GROUP BY ALL

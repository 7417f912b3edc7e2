-- uses: delivered_trips, trip_modes
SELECT trip_mode, file_month, trip_mode || '_tripdata_' || file_month || '.parquet' AS file_name,
       if(delivered > 0, 'landed', 'missing') AS status, coalesce(delivered, 0) AS row_count
FROM (SELECT trip_mode, printf('2025-%02d', unnest(range(1, 13))) AS file_month FROM trip_modes)
LEFT JOIN (SELECT trip_mode, file_month, count(*) AS delivered FROM delivered_trips GROUP BY ALL)
USING (trip_mode, file_month)

-- uses: delivered_trips
SELECT trip_mode, file_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(*) FILTER (value < 0) AS negative_values, count(*) FILTER (value = 0) AS zero_values,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM (SELECT * EXCLUDE (pickup_datetime, dropoff_datetime, date) FROM delivered_trips)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (trip_mode, file_month))))
GROUP BY ALL

-- uses: judged_trips, trip_modes
SELECT trip_mode,
       count(file_month) AS rows_before,
       count(file_month) FILTER (reason IS NULL) AS rows_after,
       min(date) FILTER (reason IS NULL) AS first_date,
       max(date) FILTER (reason IS NULL) AS last_date,
       count(*) FILTER (reason IS NULL AND dropoff_location_id NOT BETWEEN 1 AND 263) AS dropoff_zones_nulled
FROM trip_modes LEFT JOIN judged_trips USING (trip_mode)
GROUP BY trip_mode

WITH stacked AS (
    SELECT 'yellow' AS trip_mode, * FROM yellow_trips
    UNION ALL BY NAME SELECT 'green' AS trip_mode, * FROM green_trips
    UNION ALL BY NAME SELECT 'fhv' AS trip_mode, * FROM fhv_trips
    UNION ALL BY NAME SELECT 'hvfhv' AS trip_mode, * FROM hvfhv_trips
)
SELECT trip_mode, coalesce(tpep_pickup_datetime, lpep_pickup_datetime, pickup_datetime) AS pickup_datetime,
       coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime, dropoff_datetime) AS dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       copies, first_file_month, last_file_month
FROM (SELECT * EXCLUDE (file_month), count(*) AS copies,
             min(file_month) AS first_file_month, max(file_month) AS last_file_month
      FROM stacked
      GROUP BY ALL)
WHERE copies > 1

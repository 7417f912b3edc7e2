SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, trip_distance
FROM yellow_trips
UNION ALL SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, trip_distance FROM green_trips
UNION ALL SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, NULL FROM fhv_trips
UNION ALL SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles FROM hvfhv_trips

SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       trip_distance, fare_amount, total_amount, passenger_count, congestion_surcharge, cbd_congestion_fee
FROM yellow_trips
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
       trip_distance, fare_amount, total_amount, passenger_count, congestion_surcharge, cbd_congestion_fee
FROM green_trips
UNION ALL BY NAME
SELECT pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id
FROM fhv_trips
UNION ALL BY NAME
SELECT pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       trip_miles AS trip_distance, trip_time, base_passenger_fare, tolls, tips, driver_pay,
       congestion_surcharge, cbd_congestion_fee
FROM hvfhv_trips

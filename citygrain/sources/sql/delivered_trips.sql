WITH stacked AS (
    SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime),
           'yellow' AS trip_mode
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime),
           'green' AS trip_mode
    FROM green_trips
    UNION ALL BY NAME
    SELECT *, 'fhv' AS trip_mode FROM fhv_trips
    UNION ALL BY NAME
    SELECT * RENAME (trip_miles AS trip_distance), 'hvfhv' AS trip_mode FROM hvfhv_trips
)
SELECT pickup_datetime, dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
       if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
       if(isnan(total_amount), NULL, total_amount) AS total_amount,
       if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
       trip_time::DOUBLE AS trip_time,
       if(isnan(base_passenger_fare), NULL, base_passenger_fare) AS base_passenger_fare,
       if(isnan(tolls), NULL, tolls) AS tolls,
       if(isnan(tips), NULL, tips) AS tips,
       if(isnan(driver_pay), NULL, driver_pay) AS driver_pay,
       if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
       if(isnan(cbd_congestion_fee), NULL, cbd_congestion_fee) AS cbd_congestion_fee,
       trip_mode, pickup_datetime::DATE AS date, file_month
FROM stacked

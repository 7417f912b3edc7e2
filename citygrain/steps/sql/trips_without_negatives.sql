-- uses: trips_harmonized
SELECT *
FROM trips_harmonized
WHERE (trip_distance < 0 OR fare_amount < 0 OR total_amount < 0 OR passenger_count < 0 OR trip_time < 0
       OR base_passenger_fare < 0 OR tolls < 0 OR tips < 0 OR driver_pay < 0 OR congestion_surcharge < 0
       OR cbd_congestion_fee < 0) IS NOT TRUE

-- uses: reissues_harmonized
SELECT *, pickup_location_id::BIGINT AS taxi_zone_id
FROM reissues_harmonized
WHERE year(date) = 2025 AND pickup_location_id BETWEEN 1 AND 263
  AND least(0, trip_distance, fare_amount, total_amount, passenger_count, trip_time, base_passenger_fare, tolls, tips,
            driver_pay, congestion_surcharge, cbd_congestion_fee) = 0
  AND (dropoff_datetime < pickup_datetime) IS NOT TRUE

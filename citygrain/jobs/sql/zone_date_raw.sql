-- uses: delivered_trips
SELECT date, pickup_location_id AS taxi_zone_id, trip_mode, count(*) AS trips_pickup,
       avg(trip_distance) AS trip_distance, avg(fare_amount) AS fare_amount, avg(total_amount) AS total_amount
FROM delivered_trips
WHERE date IS NOT NULL AND pickup_location_id IS NOT NULL
GROUP BY ALL

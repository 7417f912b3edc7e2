-- uses: kept_trips
SELECT date, taxi_zone_id, trip_mode, count(*) AS trips_pickup,
       avg(trip_distance) AS trip_distance, avg(fare_amount) AS fare_amount, avg(total_amount) AS total_amount,
       min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM kept_trips
GROUP BY ALL

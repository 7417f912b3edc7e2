-- uses: delivered_trips, poi_zone_features, weather_all_stations
WITH wide AS (
    SELECT year(date)::INT AS study_year, date, pickup_location_id AS taxi_zone_id,
           avg(fare_amount) FILTER (trip_mode = 'green') AS fare_amount_green,
           avg(fare_amount) FILTER (trip_mode = 'yellow') AS fare_amount_yellow,
           avg(total_amount) FILTER (trip_mode = 'green') AS total_amount_green,
           avg(total_amount) FILTER (trip_mode = 'yellow') AS total_amount_yellow,
           avg(trip_distance) FILTER (trip_mode = 'green') AS trip_distance_green,
           avg(trip_distance) FILTER (trip_mode = 'hvfhv') AS trip_distance_hvfhv,
           avg(trip_distance) FILTER (trip_mode = 'yellow') AS trip_distance_yellow,
           nullif(count(*) FILTER (trip_mode = 'fhv'), 0) AS trips_pickup_fhv,
           nullif(count(*) FILTER (trip_mode = 'green'), 0) AS trips_pickup_green,
           nullif(count(*) FILTER (trip_mode = 'hvfhv'), 0) AS trips_pickup_hvfhv,
           nullif(count(*) FILTER (trip_mode = 'yellow'), 0) AS trips_pickup_yellow
    FROM delivered_trips
    WHERE year(date) >= 2024 AND pickup_location_id BETWEEN 1 AND 263
      AND (dropoff_datetime < pickup_datetime) IS NOT TRUE
      AND least(0, trip_distance, fare_amount, total_amount, passenger_count, trip_time, base_passenger_fare,
                tolls, tips, driver_pay, congestion_surcharge, cbd_congestion_fee) = 0
    GROUP BY ALL
), city_weather AS (
    SELECT * EXCLUDE (station) FROM weather_all_stations WHERE station = 'USW00094728'
)
SELECT * FROM wide LEFT JOIN poi_zone_features USING (taxi_zone_id) LEFT JOIN city_weather USING (date)

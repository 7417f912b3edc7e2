-- uses: kept_reissues, zone_date_clean
WITH inputs AS (
    SELECT 1 AS input_no, date, taxi_zone_id, trip_mode, count(*) AS trips_pickup, avg(trip_distance) AS trip_distance,
           avg(fare_amount) AS fare_amount, avg(total_amount) AS total_amount
    FROM kept_reissues
    GROUP BY date, taxi_zone_id, trip_mode
    UNION ALL
    SELECT 2, * FROM zone_date_clean
)
SELECT date, taxi_zone_id,
       arg_min(fare_amount, input_no) FILTER (trip_mode = 'green') AS fare_amount_green,
       arg_min(fare_amount, input_no) FILTER (trip_mode = 'yellow') AS fare_amount_yellow,
       arg_min(total_amount, input_no) FILTER (trip_mode = 'green') AS total_amount_green,
       arg_min(total_amount, input_no) FILTER (trip_mode = 'yellow') AS total_amount_yellow,
       arg_min(trip_distance, input_no) FILTER (trip_mode = 'green') AS trip_distance_green,
       arg_min(trip_distance, input_no) FILTER (trip_mode = 'hvfhv') AS trip_distance_hvfhv,
       arg_min(trip_distance, input_no) FILTER (trip_mode = 'yellow') AS trip_distance_yellow,
       arg_min(trips_pickup, input_no) FILTER (trip_mode = 'fhv') AS trips_pickup_fhv,
       arg_min(trips_pickup, input_no) FILTER (trip_mode = 'green') AS trips_pickup_green,
       arg_min(trips_pickup, input_no) FILTER (trip_mode = 'hvfhv') AS trips_pickup_hvfhv,
       arg_min(trips_pickup, input_no) FILTER (trip_mode = 'yellow') AS trips_pickup_yellow
FROM inputs
GROUP BY date, taxi_zone_id

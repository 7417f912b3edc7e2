-- uses: facts_reissue_upsert, features_by_export, weather_refetch_upsert
WITH wide AS (
    SELECT date, taxi_zone_id,
           max(fare_amount) FILTER (trip_mode = 'green') AS fare_amount_green,
           max(fare_amount) FILTER (trip_mode = 'yellow') AS fare_amount_yellow,
           max(total_amount) FILTER (trip_mode = 'green') AS total_amount_green,
           max(total_amount) FILTER (trip_mode = 'yellow') AS total_amount_yellow,
           max(trip_distance) FILTER (trip_mode = 'green') AS trip_distance_green,
           max(trip_distance) FILTER (trip_mode = 'hvfhv') AS trip_distance_hvfhv,
           max(trip_distance) FILTER (trip_mode = 'yellow') AS trip_distance_yellow,
           max(trips_pickup) FILTER (trip_mode = 'fhv') AS trips_pickup_fhv,
           max(trips_pickup) FILTER (trip_mode = 'green') AS trips_pickup_green,
           max(trips_pickup) FILTER (trip_mode = 'hvfhv') AS trips_pickup_hvfhv,
           max(trips_pickup) FILTER (trip_mode = 'yellow') AS trips_pickup_yellow
    FROM facts_reissue_upsert
    WHERE trips_pickup IS NOT NULL
    GROUP BY date, taxi_zone_id
)
SELECT * EXCLUDE (export, station, response_no)
FROM wide
LEFT JOIN (SELECT * FROM features_by_export WHERE export = 'merged') USING (taxi_zone_id)
LEFT JOIN (SELECT * FROM weather_refetch_upsert WHERE station = 'USW00094728') USING (date)

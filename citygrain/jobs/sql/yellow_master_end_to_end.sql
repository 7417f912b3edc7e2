-- uses: zone_date_raw, poi_zone_features, daily_weather
SELECT *
FROM (SELECT date, taxi_zone_id, fare_amount AS fare_amount_yellow, total_amount AS total_amount_yellow,
             trip_distance AS trip_distance_yellow, trips_pickup AS trips_pickup_yellow
      FROM zone_date_raw
      WHERE trip_mode = 'yellow')
LEFT JOIN poi_zone_features USING (taxi_zone_id)
LEFT JOIN daily_weather USING (date)

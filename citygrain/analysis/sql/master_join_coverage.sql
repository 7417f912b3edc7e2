-- uses: delivered_trips, poi_zone_features, daily_weather
SELECT trip_mode, file_month, count(*) AS trips,
       count(*) FILTER (date IS NOT NULL AND pickup_location_id IS NOT NULL) AS with_keys,
       count(*) FILTER (has_polygon) AS with_polygon, count(*) FILTER (has_features) AS with_features,
       count(*) FILTER (has_weather) AS with_weather, count(*) FILTER (has_features AND has_weather) AS fully_joined,
       fully_joined / trips AS joined_share
FROM (SELECT *, pickup_location_id IN (SELECT locationid FROM taxi_zones) AS has_polygon,
             pickup_location_id IN (SELECT taxi_zone_id FROM poi_zone_features) AS has_features,
             date IN (SELECT date FROM daily_weather) AS has_weather
      FROM delivered_trips)
GROUP BY trip_mode, file_month

-- uses: trips_clean, poi_zone_features, daily_weather
SELECT trip_mode, pickup_datetime, pickup_location_id, dropoff_location_id,
       origin.poi_count_culture_attraction AS pickup_attractions,
       destination.poi_count_culture_attraction AS dropoff_attractions, temp_avg, rainy_day
FROM trips_clean
LEFT JOIN poi_zone_features origin ON origin.taxi_zone_id = pickup_location_id
LEFT JOIN poi_zone_features destination ON destination.taxi_zone_id = dropoff_location_id
LEFT JOIN daily_weather USING (date)

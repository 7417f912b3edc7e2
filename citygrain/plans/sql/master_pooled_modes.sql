-- uses: kept_trips, poi_zone_features, daily_weather
SELECT *
FROM (SELECT date, taxi_zone_id, count(*) AS trips_pickup, avg(trip_distance) AS trip_distance,
             avg(fare_amount) AS fare_amount, avg(total_amount) AS total_amount
      FROM kept_trips
      GROUP BY date, taxi_zone_id)
LEFT JOIN poi_zone_features USING (taxi_zone_id)
LEFT JOIN daily_weather USING (date)

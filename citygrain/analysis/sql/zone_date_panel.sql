-- uses: daily_pickups, poi_zone_features, attraction_zones
SELECT date, taxi_zone_id, trips, weekend, coalesce(poi_count_total, 0) AS places,
       coalesce(poi_count_culture_attraction, 0) AS attractions,
       taxi_zone_id IN (SELECT taxi_zone_id FROM attraction_zones) AS attraction_zone,
       temp_avg, prcp, rainy_day, heavy_rain_day, pleasant_temp_day
FROM daily_pickups LEFT JOIN poi_zone_features USING (taxi_zone_id)

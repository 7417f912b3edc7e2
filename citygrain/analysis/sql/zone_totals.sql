-- uses: kept_trips, poi_zone_features
SELECT taxi_zone_id, coalesce(poi_count_total, 0) AS places,
       coalesce(poi_count_culture_attraction, 0) AS attractions, coalesce(n, 0) AS pickups
FROM (SELECT DISTINCT locationid AS taxi_zone_id FROM taxi_zones)
LEFT JOIN poi_zone_features USING (taxi_zone_id)
LEFT JOIN (SELECT taxi_zone_id, count(*) AS n FROM kept_trips GROUP BY ALL) USING (taxi_zone_id)

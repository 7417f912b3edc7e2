-- uses: delivered_trips, poi_zone_features
SELECT taxi_zone_id, coalesce(z.n, 0) AS polygon_rows, coalesce(p.n, 0) AS pickups, coalesce(d.n, 0) AS dropoffs,
       coalesce(poi_count_total, 0) AS places,
       CASE WHEN taxi_zone_id NOT BETWEEN 1 AND 263 THEN 'invalid_id' WHEN polygon_rows = 0 THEN 'no_polygon'
            WHEN places = 0 THEN 'no_places' WHEN pickups = 0 THEN 'no_pickups' ELSE 'complete' END AS status
FROM (SELECT locationid AS taxi_zone_id, count(*) AS n FROM taxi_zones GROUP BY ALL) z
FULL JOIN (SELECT pickup_location_id AS taxi_zone_id, count(*) AS n FROM delivered_trips GROUP BY ALL) p
USING (taxi_zone_id)
FULL JOIN (SELECT dropoff_location_id AS taxi_zone_id, count(*) AS n FROM delivered_trips GROUP BY ALL) d
USING (taxi_zone_id)
LEFT JOIN poi_zone_features USING (taxi_zone_id)
WHERE taxi_zone_id IS NOT NULL

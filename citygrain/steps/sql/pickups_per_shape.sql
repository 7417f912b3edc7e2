-- uses: delivered_trips
SELECT locationid AS taxi_zone_id, zone_name, borough, pickups
FROM taxi_zones
JOIN (SELECT pickup_location_id AS locationid, count(*) AS pickups FROM delivered_trips GROUP BY ALL) USING (locationid)

-- uses: kept_trips
SELECT date, taxi_zone_id, trip_mode, coalesce(p.n, 0) AS trips_pickup, coalesce(d.n, 0) AS trips_dropoff,
       trips_dropoff - trips_pickup AS net_inflow
FROM (SELECT date, taxi_zone_id, trip_mode, count(*) AS n FROM kept_trips GROUP BY ALL) p
FULL JOIN (SELECT dropoff_datetime::DATE AS date, dropoff_location_id AS taxi_zone_id, trip_mode, count(*) AS n
           FROM kept_trips
           WHERE dropoff_datetime IS NOT NULL AND dropoff_location_id IS NOT NULL
           GROUP BY ALL) d
USING (date, taxi_zone_id, trip_mode)

-- uses: zone_date_raw, zone_date_clean
SELECT date, taxi_zone_id, trip_mode, r.trips_pickup AS raw_trips, coalesce(c.trips_pickup, 0) AS clean_trips,
       raw_trips - clean_trips AS dropped_trips,
       r.fare_amount AS raw_fare_amount, c.fare_amount AS clean_fare_amount,
       r.trip_distance AS raw_trip_distance, c.trip_distance AS clean_trip_distance
FROM zone_date_raw r LEFT JOIN zone_date_clean c USING (date, taxi_zone_id, trip_mode)
WHERE r.trips_pickup IS DISTINCT FROM c.trips_pickup

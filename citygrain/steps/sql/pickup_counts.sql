-- uses: zone_date_clean
SELECT date, taxi_zone_id, trip_mode, trips_pickup FROM zone_date_clean

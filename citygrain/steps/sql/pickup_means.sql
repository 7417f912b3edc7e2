-- uses: zone_date_clean
SELECT * EXCLUDE (trips_pickup) FROM zone_date_clean

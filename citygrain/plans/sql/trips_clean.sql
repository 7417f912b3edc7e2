-- uses: kept_trips
SELECT * EXCLUDE (file_month, taxi_zone_id, weekend, duration) FROM kept_trips

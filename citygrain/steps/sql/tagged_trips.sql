-- uses: delivered_trips
SELECT file_month, pickup_location_id AS pulocationid, dropoff_location_id AS dolocationid, trip_mode
FROM delivered_trips

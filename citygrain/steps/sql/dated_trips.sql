-- uses: delivered_trips
SELECT trip_mode, pickup_datetime, dropoff_datetime, date FROM delivered_trips

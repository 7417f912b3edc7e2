-- uses: trips_harmonized
SELECT * FROM trips_harmonized WHERE (dropoff_datetime < pickup_datetime) IS NOT TRUE

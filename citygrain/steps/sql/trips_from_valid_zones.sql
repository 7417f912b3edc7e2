-- uses: trips_harmonized
SELECT * FROM trips_harmonized WHERE pickup_location_id BETWEEN 1 AND 263

-- uses: trips_harmonized
SELECT * FROM trips_harmonized WHERE date IS NOT NULL AND pickup_location_id IS NOT NULL

-- uses: trips_harmonized
SELECT * REPLACE (CASE WHEN dropoff_location_id BETWEEN 1 AND 263 THEN dropoff_location_id END AS dropoff_location_id)
FROM trips_harmonized

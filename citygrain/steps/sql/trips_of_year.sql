-- uses: trips_harmonized
SELECT * FROM trips_harmonized WHERE year(date) = 2025

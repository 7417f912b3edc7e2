-- uses: trips_clean
SELECT date, pickup_location_id AS taxi_zone_id, trip_mode, count(*) AS distinct_trips
FROM (SELECT DISTINCT * FROM trips_clean)
GROUP BY ALL

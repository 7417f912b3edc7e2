-- uses: kept_trips, kept_reissues, zone_date_clean
WITH trips AS (
    SELECT * FROM kept_trips ANTI JOIN trip_reissues USING (trip_mode, file_month)
    UNION ALL BY NAME
    SELECT * FROM kept_reissues
)
SELECT *
FROM (SELECT date, taxi_zone_id, trip_mode, count(*) AS trips_pickup,
             avg(trip_distance) AS trip_distance, avg(fare_amount) AS fare_amount, avg(total_amount) AS total_amount
      FROM trips
      GROUP BY ALL)
FULL JOIN (SELECT date, taxi_zone_id, trip_mode, trips_pickup AS old_trips_pickup FROM zone_date_clean)
USING (date, taxi_zone_id, trip_mode)

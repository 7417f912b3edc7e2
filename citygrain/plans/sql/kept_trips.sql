-- uses: judged_trips
SELECT * EXCLUDE (reason)
         REPLACE (CASE WHEN dropoff_location_id BETWEEN 1 AND 263 THEN dropoff_location_id END AS dropoff_location_id),
       pickup_location_id AS taxi_zone_id,
       (isodow(date) > 5)::INT AS weekend,
       date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 AS duration
FROM judged_trips
WHERE reason IS NULL

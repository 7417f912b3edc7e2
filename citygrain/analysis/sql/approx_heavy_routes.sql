-- uses: kept_trips
SELECT trip_mode, pickup_location_id, dropoff_location_id, count(*) AS estimated_trips,
       (sum(count(*)) OVER (PARTITION BY trip_mode))::BIGINT AS mode_trips
FROM kept_trips
WHERE dropoff_location_id IS NOT NULL
GROUP BY trip_mode, pickup_location_id, dropoff_location_id
QUALIFY estimated_trips >= 0.001 * mode_trips

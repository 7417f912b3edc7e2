-- uses: kept_trips
SELECT month(date)::INT AS pickup_month, pickup_location_id, dropoff_location_id, count(*) AS trips,
       median(duration) AS median_seconds, quantile_cont(duration, 0.9) AS p90_seconds,
       median(fare_amount) AS median_fare, avg(trip_distance) AS mean_distance
FROM kept_trips
WHERE dropoff_location_id IS NOT NULL
GROUP BY ALL

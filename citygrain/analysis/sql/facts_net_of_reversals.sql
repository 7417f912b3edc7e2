-- uses: kept_trips, delivered_trips
WITH charges AS (
    SELECT *, row_number() OVER (PARTITION BY trip_mode, pickup_datetime, dropoff_datetime, pickup_location_id,
                                              fare_amount) AS nth
    FROM kept_trips
    WHERE trip_mode IN ('yellow', 'green')
), reversals AS (
    SELECT *, row_number() OVER (PARTITION BY trip_mode, pickup_datetime, dropoff_datetime, pickup_location_id,
                                              fare_amount) AS nth
    FROM delivered_trips
    WHERE fare_amount < 0
)
SELECT c.date, c.taxi_zone_id, c.trip_mode, count(*) AS trips_pickup, count(r.nth) AS reversed_trips,
       count(*) - count(r.nth) AS net_trips, avg(c.fare_amount) FILTER (r.nth IS NULL) AS net_fare_amount
FROM charges c
LEFT JOIN reversals r
  ON c.trip_mode = r.trip_mode AND c.pickup_datetime = r.pickup_datetime AND c.nth = r.nth
 AND c.dropoff_datetime IS NOT DISTINCT FROM r.dropoff_datetime
 AND c.pickup_location_id = r.pickup_location_id AND c.fare_amount = -r.fare_amount
GROUP BY ALL

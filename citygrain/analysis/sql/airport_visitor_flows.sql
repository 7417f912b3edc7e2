-- uses: kept_trips, attraction_zones
WITH ends AS (
    SELECT *, unnest(['from', 'to']) AS direction, unnest([pickup_location_id, dropoff_location_id]) AS airport_zone_id,
           unnest([dropoff_location_id, pickup_location_id]) AS other_end
    FROM kept_trips
    WHERE pickup_location_id <> dropoff_location_id
)
SELECT airport_zone_id, direction, month(date)::INT AS pickup_month, count(*) AS trips,
       count(sights.taxi_zone_id) AS attraction_trips, attraction_trips / trips AS attraction_share,
       avg(passenger_count) AS mean_passengers
FROM ends LEFT JOIN attraction_zones sights ON sights.taxi_zone_id = other_end
WHERE airport_zone_id IN (SELECT locationid FROM taxi_zones WHERE zone_name ILIKE '%airport%')
GROUP BY airport_zone_id, direction, pickup_month

-- uses: kept_trips, trip_modes
WITH counted AS (
    SELECT *, count(*) AS n
    FROM (SELECT trip_mode, unnest(['zone', 'date', 'zone_date', 'zone_hour', 'route_date']) AS grain,
                 unnest([taxi_zone_id::TEXT, date::TEXT, taxi_zone_id || ' ' || date,
                         taxi_zone_id || ' ' || date || ' ' || hour(pickup_datetime),
                         taxi_zone_id || ' ' || date || ' ' || dropoff_location_id]) AS key
          FROM kept_trips)
    WHERE key IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT grain, trip_mode, count(key) AS keys
    FROM (SELECT trip_mode, unnest(['zone', 'date', 'zone_date', 'zone_hour', 'route_date']) AS grain FROM trip_modes)
    LEFT JOIN counted USING (grain, trip_mode)
    GROUP BY ALL
), shared AS (
    SELECT grain, a.trip_mode AS one, b.trip_mode AS other, count(*) AS keys,
           sum(a.n * b.n)::BIGINT AS joined, max(a.n * b.n) AS largest
    FROM counted a JOIN counted b USING (grain, key)
    GROUP BY ALL
)
SELECT a.grain, a.trip_mode AS mode_a, b.trip_mode AS mode_b, a.keys AS keys_a, b.keys AS keys_b,
       coalesce(s.keys, 0) AS shared_keys, coalesce(joined, 0) AS join_rows, coalesce(largest, 0) AS largest_key_rows
FROM totals a
JOIN totals b ON a.grain = b.grain AND a.trip_mode < b.trip_mode
LEFT JOIN shared s ON s.grain = a.grain AND one = a.trip_mode AND other = b.trip_mode

-- uses: kept_trips
SELECT taxi_zone_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trips
FROM (SELECT taxi_zone_id,
             time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM kept_trips)
GROUP BY ALL

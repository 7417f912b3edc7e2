-- uses: kept_trips
SELECT date, taxi_zone_id, trip_mode,
       count(*) FILTER (months_late < 2) AS trips_pickup, count(*) FILTER (months_late >= 2) AS late_trips
FROM (SELECT *, date_diff('month', date, (file_month || '-01')::DATE) AS months_late FROM kept_trips)
GROUP BY ALL

-- uses: kept_trips, daily_weather
SELECT * REPLACE (coalesce(trips, 0) AS trips), (isodow(date) > 5)::INT AS weekend
FROM (SELECT DATE '2025-01-01' + unnest(range(365))::INT AS date, range AS taxi_zone_id FROM range(1, 264))
LEFT JOIN (SELECT date, taxi_zone_id, count(*) AS trips FROM kept_trips GROUP BY ALL) USING (date, taxi_zone_id)
LEFT JOIN daily_weather USING (date)

-- uses: daily_pickups
SELECT date, taxi_zone_id, trips,
       CASE WHEN date >= '2025-01-07' THEN avg(trips) OVER (by_date ROWS 6 PRECEDING) END AS mean_7d,
       CASE WHEN date >= '2025-01-28' THEN avg(trips) OVER (by_date ROWS 27 PRECEDING) END AS mean_28d,
       lag(trips, 7) OVER by_date AS trips_week_before, (sum(trips) OVER by_date)::BIGINT AS trips_to_date
FROM daily_pickups
WINDOW by_date AS (PARTITION BY taxi_zone_id ORDER BY date)
QUALIFY max(trips) OVER (PARTITION BY taxi_zone_id) > 0

-- uses: zone_date_panel
SELECT attraction_zone, (floor(temp_avg / 5) * 5)::BIGINT AS temp_band, rainy_day, count(DISTINCT date) AS days,
       count(*) AS zone_days, sum(trips)::BIGINT AS trips, avg(trips) AS mean_trips,
       avg(trips) / nullif(any_value(overall), 0) AS demand_index
FROM (SELECT *, avg(trips) OVER (PARTITION BY attraction_zone) AS overall
      FROM zone_date_panel
      WHERE temp_avg IS NOT NULL AND prcp IS NOT NULL)
GROUP BY ALL

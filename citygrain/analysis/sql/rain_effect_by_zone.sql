-- uses: daily_pickups
SELECT taxi_zone_id, weekend,
       count(*) FILTER (prcp = 0) AS dry_days, count(*) FILTER (prcp > 0) AS rainy_days,
       count(*) FILTER (prcp >= 10) AS heavy_days,
       avg(trips) FILTER (prcp = 0) AS dry_mean, avg(trips) FILTER (prcp > 0) AS rainy_mean,
       avg(trips) FILTER (prcp >= 10) AS heavy_mean, rainy_mean / nullif(dry_mean, 0) AS rain_ratio
FROM daily_pickups
WHERE prcp IS NOT NULL
GROUP BY taxi_zone_id, weekend

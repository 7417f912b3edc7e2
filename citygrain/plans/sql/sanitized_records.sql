-- uses: weather_records
SELECT *, (tmax + tmin) / 2 AS temp_avg,
       if(prcp > 0, 1, 0) AS rainy_day,
       if(prcp >= 10, 1, 0) AS heavy_rain_day,
       if(temp_avg BETWEEN 15 AND 27, 1, 0) AS pleasant_temp_day
FROM (SELECT * REPLACE (if(tmax < tmin, NULL, tmax) AS tmax, if(tmax < tmin, NULL, tmin) AS tmin,
                        if(prcp < 0, NULL, prcp) AS prcp, if(awnd < 0, NULL, awnd) AS awnd,
                        if(snow < 0, NULL, snow) AS snow)
      FROM weather_records)

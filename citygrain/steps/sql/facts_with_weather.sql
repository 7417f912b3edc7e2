-- uses: zone_date_clean, daily_weather
SELECT * FROM zone_date_clean LEFT JOIN daily_weather USING (date)

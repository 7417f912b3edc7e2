-- uses: weather_all_stations
SELECT * FROM weather_all_stations

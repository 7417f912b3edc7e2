-- uses: weather_json_scan
SELECT * EXCLUDE (station) FROM weather_json_scan WHERE station = 'USW00094728' AND (year(date) = 2025 OR date IS NULL)

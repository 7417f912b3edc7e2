-- uses: weather_all_stations
WITH calendar AS (
    SELECT station, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM weather_all_stations
    GROUP BY station
)
SELECT c.station, c.date, own.date IS NOT NULL AS observed, known.temp_avg, known.date AS temp_date,
       (c.date - known.date)::INT AS age_days
FROM calendar c
LEFT JOIN weather_all_stations own ON own.station = c.station AND own.date = c.date
ASOF LEFT JOIN (SELECT * FROM weather_all_stations WHERE temp_avg IS NOT NULL) known
  ON known.station = c.station AND c.date >= known.date

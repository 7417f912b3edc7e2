-- uses: weather_all_stations
WITH measured AS (
    SELECT station, date, temp_avg, station <> 'USW00094728' AS borrowed,
           temp_avg - max(temp_avg) FILTER (station = 'USW00094728') OVER (PARTITION BY date) AS difference
    FROM weather_all_stations
    WHERE year(date) = 2025 AND temp_avg IS NOT NULL
), offers AS (
    SELECT date, temp_avg - avg(difference) OVER same AS temp_avg, borrowed, station,
           round(stddev_pop(difference) OVER same, 6) AS typical_error
    FROM measured
    WINDOW same AS (PARTITION BY station)
    QUALIFY NOT borrowed OR count(difference) OVER same >= 30
)
SELECT *
FROM (SELECT DATE '2025-01-01' + range::INT AS date FROM range(365)) LEFT JOIN offers USING (date)
QUALIFY row_number() OVER (PARTITION BY date ORDER BY borrowed, typical_error, station) = 1

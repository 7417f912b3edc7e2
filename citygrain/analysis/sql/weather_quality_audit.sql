-- uses: weather_records
WITH checked AS (
    SELECT typed.*, date - lag(date) OVER (PARTITION BY typed.station ORDER BY date) - 1 AS gap,
           list_count([sent.tmax, sent.tmin, sent.prcp, sent.awnd, sent.snow])
               > list_count([typed.tmax, typed.tmin, typed.prcp, typed.awnd, typed.snow]) AS has_junk
    FROM weather_records typed JOIN weather_observations sent USING (row_no)
)
SELECT station, count(*) AS records, count(*) - count(date) AS bad_dates, count(DISTINCT date) AS observed_days,
       records - bad_dates - observed_days AS superseded, min(date) AS first_date, max(date) AS last_date,
       greatest(max(gap), 0) AS longest_gap_days, count(*) FILTER (has_junk) AS junk_records,
       count(*) FILTER (prcp < 0 OR awnd < 0 OR snow < 0) AS negative_records,
       count(*) FILTER (tmax < tmin) AS inverted_records
FROM checked
GROUP BY station

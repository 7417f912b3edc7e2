-- uses: delivered_trips
SELECT *, trips / sum(trips) OVER (PARTITION BY trip_mode, file_month) AS file_share
FROM (SELECT trip_mode, file_month, date_diff('month', date, (file_month || '-01')::DATE)::INT AS months_late,
             count(*) AS trips
      FROM delivered_trips
      GROUP BY ALL)

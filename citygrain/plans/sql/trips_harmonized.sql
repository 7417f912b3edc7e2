-- uses: delivered_trips
SELECT * EXCLUDE (file_month) FROM delivered_trips

-- uses: delivered_trips
SELECT pickup_datetime, date, year(date)::INT AS year FROM delivered_trips

-- uses: delivered_trips
SELECT *,
       CASE WHEN date IS NULL THEN 'no_date'
            WHEN year(date) <> 2025 THEN 'wrong_year'
            WHEN pickup_location_id IS NULL OR pickup_location_id NOT BETWEEN 1 AND 263 THEN 'bad_pickup_zone'
            WHEN trip_distance < 0 OR fare_amount < 0 OR total_amount < 0 OR passenger_count < 0 OR trip_time < 0
                 OR base_passenger_fare < 0 OR tolls < 0 OR tips < 0 OR driver_pay < 0 OR congestion_surcharge < 0
                 OR cbd_congestion_fee < 0 THEN 'negative_measure'
            WHEN dropoff_datetime < pickup_datetime THEN 'ends_before_start'
       END AS reason
FROM delivered_trips

-- uses: reissue_cells
SELECT row_no, r.trip_mode, r.file_month,
       max(moment) FILTER (target_column = 'pickup_datetime') AS pickup_datetime,
       max(moment) FILTER (target_column = 'dropoff_datetime') AS dropoff_datetime,
       max(number) FILTER (target_column = 'pickup_location_id') AS pickup_location_id,
       max(number) FILTER (target_column = 'dropoff_location_id') AS dropoff_location_id,
       max(number) FILTER (target_column = 'trip_distance') AS trip_distance,
       max(number) FILTER (target_column = 'fare_amount') AS fare_amount,
       max(number) FILTER (target_column = 'total_amount') AS total_amount,
       max(number) FILTER (target_column = 'passenger_count') AS passenger_count,
       max(number) FILTER (target_column = 'trip_time') AS trip_time,
       max(number) FILTER (target_column = 'base_passenger_fare') AS base_passenger_fare,
       max(number) FILTER (target_column = 'tolls') AS tolls,
       max(number) FILTER (target_column = 'tips') AS tips,
       max(number) FILTER (target_column = 'driver_pay') AS driver_pay,
       max(number) FILTER (target_column = 'congestion_surcharge') AS congestion_surcharge,
       max(number) FILTER (target_column = 'cbd_congestion_fee') AS cbd_congestion_fee,
       (CASE WHEN bool_or(target_column = 'pickup_datetime') THEN pickup_datetime ELSE dropoff_datetime END)::DATE
           AS date
FROM trip_reissues r LEFT JOIN reissue_cells USING (row_no)
GROUP BY row_no, r.trip_mode, r.file_month

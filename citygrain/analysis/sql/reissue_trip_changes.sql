-- uses: delivered_trips, reissue_cells, reissues_harmonized
WITH supplied AS (
    SELECT trip_mode, file_month, list(DISTINCT target_column) AS names
    FROM trip_reissues LEFT JOIN reissue_cells USING (row_no, trip_mode, file_month)
    GROUP BY ALL
), earlier AS (
    SELECT trip_mode, file_month, dropoff_datetime, pickup_location_id, dropoff_location_id,
           if('pickup_datetime' IN names, pickup_datetime, NULL),
           if('trip_distance' IN names, trip_distance, NULL),
           if('fare_amount' IN names, fare_amount, NULL),
           if('total_amount' IN names, total_amount, NULL),
           if('passenger_count' IN names, passenger_count, NULL),
           if('trip_time' IN names, trip_time, NULL),
           if('base_passenger_fare' IN names, base_passenger_fare, NULL),
           if('tolls' IN names, tolls, NULL),
           if('tips' IN names, tips, NULL),
           if('driver_pay' IN names, driver_pay, NULL),
           if('congestion_surcharge' IN names, congestion_surcharge, NULL),
           if('cbd_congestion_fee' IN names, cbd_congestion_fee, NULL)
    FROM delivered_trips JOIN supplied USING (trip_mode, file_month)
), later AS (
    SELECT trip_mode, file_month, dropoff_datetime, pickup_location_id, dropoff_location_id,
           pickup_datetime, trip_distance, fare_amount, total_amount, passenger_count, trip_time,
           base_passenger_fare, tolls, tips, driver_pay, congestion_surcharge, cbd_congestion_fee
    FROM reissues_harmonized
), fates AS (
    SELECT trip_mode, file_month, 'first' AS fate FROM earlier
    UNION ALL SELECT trip_mode, file_month, 'reissued' FROM later
    UNION ALL SELECT trip_mode, file_month, 'unchanged' FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT trip_mode, file_month, 'matched'
    FROM (SELECT trip_mode, file_month, dropoff_datetime, pickup_location_id, dropoff_location_id FROM earlier
          INTERSECT ALL
          SELECT trip_mode, file_month, dropoff_datetime, pickup_location_id, dropoff_location_id FROM later)
)
SELECT trip_mode, file_month, count(*) FILTER (fate = 'first') AS first_trips,
       count(*) FILTER (fate = 'reissued') AS reissued_trips, count(*) FILTER (fate = 'unchanged') AS unchanged_trips,
       count(*) FILTER (fate = 'matched') - unchanged_trips AS corrected_trips,
       first_trips - unchanged_trips - corrected_trips AS withdrawn_trips,
       reissued_trips - unchanged_trips - corrected_trips AS added_trips
FROM fates
GROUP BY trip_mode, file_month

WITH keyed AS (
    SELECT *, unnest(json_keys(record_json)) AS source_column
    FROM trip_reissues
    WHERE CASE WHEN json_valid(record_json) THEN json_type(record_json) = 'OBJECT' END
), mapped AS (
    SELECT row_no, trip_mode, file_month, source_column,
           json_extract_string(record_json, '$."' || source_column || '"') AS text,
           CASE WHEN regexp_full_match(lower(source_column), '([tl]pep_)?pickup_datetime') THEN 'pickup_datetime'
                WHEN regexp_full_match(lower(source_column), '([tl]pep_)?dropoff_datetime') THEN 'dropoff_datetime'
                WHEN lower(source_column) IN ('pulocationid', 'pickup_location_id') THEN 'pickup_location_id'
                WHEN lower(source_column) IN ('dolocationid', 'dropoff_location_id') THEN 'dropoff_location_id'
                WHEN lower(source_column) = 'trip_miles' THEN 'trip_distance'
                WHEN source_column IN ('trip_distance', 'fare_amount', 'total_amount', 'passenger_count', 'trip_time',
                                       'base_passenger_fare', 'tolls', 'tips', 'driver_pay', 'congestion_surcharge',
                                       'cbd_congestion_fee') THEN source_column
           END AS target_column
    FROM keyed
)
SELECT *,
       CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(text AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS moment
FROM mapped

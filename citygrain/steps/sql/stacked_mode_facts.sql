-- uses: zone_date_clean
SELECT *, list_position(['yellow', 'green', 'fhv', 'hvfhv'], trip_mode) AS input_no FROM zone_date_clean

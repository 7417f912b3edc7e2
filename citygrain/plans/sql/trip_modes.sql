SELECT unnest(['yellow', 'green', 'fhv', 'hvfhv']) AS trip_mode

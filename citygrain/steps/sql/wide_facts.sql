-- uses: zone_date_master
SELECT date, taxi_zone_id, COLUMNS('_(yellow|green|fhv|hvfhv)$') FROM zone_date_master

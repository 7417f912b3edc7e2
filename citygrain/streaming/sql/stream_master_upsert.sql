-- uses: zone_date_master
SELECT * FROM zone_date_master

-- uses: zone_date_clean
SELECT * FROM zone_date_clean

-- uses: poi_csv_scan
SELECT row_no, latitude, longitude FROM poi_csv_scan

-- uses: poi_coordinates
SELECT row_no, latitude, longitude FROM poi_coordinates

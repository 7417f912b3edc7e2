-- uses: poi_reprojected, listing_zones
SELECT row_no, 'LambertConformalConic' AS projection, x, y,
       row_no IN (SELECT row_no FROM listing_zones WHERE source_table = 'poi_places') AS on_layer
FROM poi_reprojected

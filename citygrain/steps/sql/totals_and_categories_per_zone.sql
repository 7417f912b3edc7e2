-- uses: poi_zone_features
SELECT * FROM poi_zone_features

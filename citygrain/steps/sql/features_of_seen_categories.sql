-- uses: poi_zone_features
-- SQL cannot drop columns by their values, so this holds for data in which every category occurs.
SELECT * FROM poi_zone_features

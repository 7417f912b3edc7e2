-- uses: poi_zone_features
SELECT * EXCLUDE (poi_count_total, poi_name_examples) FROM poi_zone_features

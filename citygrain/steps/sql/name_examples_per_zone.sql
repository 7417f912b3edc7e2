-- uses: poi_zone_features
SELECT taxi_zone_id, poi_name_examples FROM poi_zone_features

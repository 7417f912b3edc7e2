-- uses: poi_zone_features
SELECT taxi_zone_id, poi_count_total FROM poi_zone_features

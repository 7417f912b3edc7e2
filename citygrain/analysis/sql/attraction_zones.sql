-- uses: zone_category_specialization
SELECT taxi_zone_id FROM zone_category_specialization WHERE poi_category = 'culture_attraction' AND specialized

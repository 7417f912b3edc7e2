-- uses: poi_zone_assignment
SELECT taxi_zone_id, feature_name, (row_number() OVER (PARTITION BY taxi_zone_id ORDER BY feature_name))::INT AS rank
FROM poi_zone_assignment
WHERE taxi_zone_id IS NOT NULL AND feature_name IS NOT NULL
GROUP BY taxi_zone_id, feature_name
QUALIFY rank <= 10

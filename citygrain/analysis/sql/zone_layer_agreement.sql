-- uses: poi_zone_assignment, geojson_matches
SELECT taxi_zone_id, count(p.row_no) AS projected_places, count(g.row_no) AS geojson_places,
       count(p.row_no + g.row_no) AS shared_places, shared_places / count(*) AS agreement
FROM (SELECT DISTINCT row_no, taxi_zone_id FROM poi_zone_assignment WHERE taxi_zone_id IS NOT NULL) p
FULL JOIN (SELECT DISTINCT row_no, taxi_zone_id FROM geojson_matches WHERE source_table = 'poi_places') g
USING (row_no, taxi_zone_id)
GROUP BY taxi_zone_id

-- uses: poi_zone_assignment, geojson_matches, poi_export_merge, listing_zones
WITH matches AS (
    SELECT 'first' AS export, * FROM poi_zone_assignment WHERE taxi_zone_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'later' AS export, * FROM geojson_matches WHERE source_table = 'poi_csv_records'
    UNION ALL BY NAME
    SELECT 'merged' AS export, * FROM poi_export_merge JOIN listing_zones USING (source_table, row_no)
)
SELECT export, taxi_zone_id, count(*) AS poi_count_total,
       coalesce(array_to_string(list_sort(list_distinct(list(feature_name)))[:10], '; '), '') AS poi_name_examples,
       count(*) FILTER (poi_category = 'civic_public_service') AS poi_count_civic_public_service,
       count(*) FILTER (poi_category = 'culture_attraction') AS poi_count_culture_attraction,
       count(*) FILTER (poi_category = 'education') AS poi_count_education,
       count(*) FILTER (poi_category = 'health') AS poi_count_health,
       count(*) FILTER (poi_category = 'other') AS poi_count_other,
       count(*) FILTER (poi_category = 'park_recreation') AS poi_count_park_recreation,
       count(*) FILTER (poi_category = 'transport_hub') AS poi_count_transport_hub
FROM matches
GROUP BY export, taxi_zone_id

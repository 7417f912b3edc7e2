-- uses: parsed_listings, poi_coordinates, poi_zone_assignment
SELECT (SELECT count(*) FROM poi_places) AS input_rows,
       (SELECT count(latitude + longitude) FROM parsed_listings) AS parsed_rows,
       (SELECT count(*) FROM poi_coordinates) AS in_box_rows,
       count(*) AS points_before_join,
       coalesce(sum(matches), 0)::BIGINT AS rows_after_join,
       count(*) FILTER (matches > 0) AS matched_points,
       count(*) FILTER (matches > 1) AS multi_match_points,
       count(*) FILTER (matches = 0) AS unmatched_points,
       (SELECT count(DISTINCT taxi_zone_id) FROM poi_zone_assignment) AS zones_hit
FROM (SELECT count(taxi_zone_id) AS matches FROM poi_zone_assignment GROUP BY row_no)

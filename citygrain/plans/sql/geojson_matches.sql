-- uses: first_listings, zone_geojson_scan
WITH edges AS (
    SELECT feature_no, taxi_zone_id, longitude AS x1, latitude AS y1,
           lead(longitude) OVER ring AS x2, lead(latitude) OVER ring AS y2
    FROM zone_geojson_scan
    WHERE taxi_zone_id IS NOT NULL
    WINDOW ring AS (PARTITION BY feature_no, polygon_no, ring_no ORDER BY vertex_no)
    QUALIFY x2 IS NOT NULL
)
SELECT source_table, row_no, feature_name, poi_category, feature_no, taxi_zone_id
FROM (SELECT *, longitude AS x, latitude AS y FROM first_listings)
JOIN edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
GROUP BY ALL
HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
   AND NOT bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))

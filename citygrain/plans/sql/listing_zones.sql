-- uses: projected_listings, zone_segments
SELECT source_table, row_no, taxi_zone_id
FROM projected_listings JOIN zone_segments ON y >= least(y1, y2) AND y < greatest(y1, y2)
GROUP BY source_table, row_no, taxi_zone_id, shape_no
HAVING count(*) FILTER (x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1

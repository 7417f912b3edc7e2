-- uses: positioned_places
SELECT row_no, min(hub) AS hub_row_no, min(feet) AS distance_feet
FROM (SELECT a.row_no, h.row_no AS hub, sqrt((a.x - h.x) ^ 2 + (a.y - h.y) ^ 2) AS feet
      FROM positioned_places a LEFT JOIN positioned_places h ON h.poi_category = 'transport_hub'
      WHERE a.poi_category = 'culture_attraction'
      QUALIFY hub IS NULL OR feet <= min(feet) OVER (PARTITION BY a.row_no) + 1e-6)
GROUP BY row_no

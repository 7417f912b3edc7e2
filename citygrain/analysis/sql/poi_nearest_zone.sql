-- uses: positioned_places, poi_zone_assignment, zone_segments
WITH projected AS (
    SELECT row_no, taxi_zone_id, x - x1 AS px, y - y1 AS py, x2 - x1 AS dx, y2 - y1 AS dy,
           least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS along
    FROM positioned_places, zone_segments
    WHERE row_no IN (SELECT row_no FROM poi_zone_assignment WHERE taxi_zone_id IS NULL)
), closest AS (
    SELECT row_no, taxi_zone_id, min(sqrt((px - along * dx) ^ 2 + (py - along * dy) ^ 2)) AS feet
    FROM projected
    GROUP BY row_no, taxi_zone_id
    QUALIFY feet <= min(feet) OVER (PARTITION BY row_no) + 1e-6
)
SELECT row_no, min(closest.taxi_zone_id) AS taxi_zone_id, min(feet) AS distance_feet
FROM (SELECT row_no FROM poi_zone_assignment WHERE taxi_zone_id IS NULL) LEFT JOIN closest USING (row_no)
GROUP BY row_no

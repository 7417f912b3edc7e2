-- uses: zone_segments
WITH both_ways AS (
    SELECT taxi_zone_id, x1, y1, x2, y2 FROM zone_segments
    UNION
    SELECT taxi_zone_id, x2, y2, x1, y1 FROM zone_segments
)
SELECT DISTINCT a.taxi_zone_id, b.taxi_zone_id AS neighbor
FROM both_ways a JOIN both_ways b USING (x1, y1, x2, y2)
WHERE a.taxi_zone_id <> b.taxi_zone_id AND (x1 <> x2 OR y1 <> y2)

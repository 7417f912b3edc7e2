SELECT shape_no, polygon_no, ring_no, taxi_zone_id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
      FROM (SELECT * EXCLUDE (rings), unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
            FROM (SELECT shape_no, locationid AS taxi_zone_id,
                         unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS polygon_no
                  FROM (SELECT *, row_number() OVER () AS shape_no FROM taxi_zones))))

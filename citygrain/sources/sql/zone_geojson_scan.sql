WITH features AS (
    SELECT feature_no, json_extract(feature_json, '$.properties') AS properties,
           [name FOR name IN json_keys(properties) IF lower(name) = 'locationid'] AS id_keys,
           TRY_CAST(properties ->> if('LocationID' IN id_keys, 'LocationID', id_keys[1]) AS DOUBLE) AS id,
           CASE feature_json ->> '$.geometry.type'
                WHEN 'Polygon' THEN json_array(json_extract(feature_json, '$.geometry.coordinates'))
                WHEN 'MultiPolygon' THEN json_extract(feature_json, '$.geometry.coordinates')
           END::DOUBLE[][][][] AS shape
    FROM zone_geojson
)
SELECT feature_no, CASE WHEN id = floor(id) THEN id::BIGINT END AS taxi_zone_id,
       properties ->> 'zone' AS zone_name, properties ->> 'borough' AS borough,
       polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, vertex_no::INT AS vertex_no,
       vertex[1] AS longitude, vertex[2] AS latitude
FROM (SELECT * EXCLUDE (ring), unnest(ring) AS vertex, generate_subscripts(ring, 1) AS vertex_no
      FROM (SELECT * EXCLUDE (rings), unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
            FROM (SELECT * EXCLUDE (shape), unnest(shape) AS rings, generate_subscripts(shape, 1) AS polygon_no
                  FROM features)))

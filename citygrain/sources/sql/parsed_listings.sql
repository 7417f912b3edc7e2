SELECT * EXCLUDE (the_geom),
       TRY_CAST(regexp_extract(the_geom, 'POINT\s*\(([-0-9.]+)\s+([-0-9.]+)\)', 2) AS DOUBLE) AS latitude,
       TRY_CAST(regexp_extract(the_geom, 'POINT\s*\(([-0-9.]+)\s+([-0-9.]+)\)', 1) AS DOUBLE) AS longitude
FROM poi_places

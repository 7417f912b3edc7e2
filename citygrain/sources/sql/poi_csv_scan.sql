WITH split AS (
    SELECT row_no, string_split(header_line, ',') AS header,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS texts
    FROM poi_csv_records
), laid_out AS (
    SELECT row_no, header,
           [CASE WHEN text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') THEN text END
            FOR text IN texts] AS fields,
           list_position([lower(name) IN ('latitude', 'lat') FOR name IN header], true) AS lat_at,
           list_position([lower(name) IN ('longitude', 'lon', 'lng') FOR name IN header], true) AS lon_at,
           CASE WHEN 'the_geom' IN header THEN list_position(header, 'the_geom')
                WHEN lat_at IS NULL OR lon_at IS NULL
                THEN list_position([name ILIKE '%point%' OR name ILIKE 'location' FOR name IN header], true)
           END AS point_at
    FROM split
), located AS (
    SELECT *, CASE WHEN point_at IS NULL THEN {'lon': fields[lon_at], 'lat': fields[lat_at]}
                   ELSE regexp_extract(fields[point_at], 'POINT\s*\(([-0-9.]+)\s+([-0-9.]+)\)', ['lon', 'lat'])
              END AS spot
    FROM laid_out
)
SELECT row_no,
       CASE WHEN 'FEATURE NAME' IN header THEN fields[list_position(header, 'FEATURE NAME')] ELSE '' END
           AS feature_name,
       fields[list_position(header, 'FACI_DOM')] AS faci_dom,
       fields[list_position(header, 'FACILITY_T')] AS facility_t,
       fields[list_position(header, 'THEME')] AS theme,
       CASE WHEN regexp_full_match(spot.lat, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(spot.lat AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(spot.lon, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(spot.lon AS DOUBLE) END AS longitude
FROM located

-- uses: parsed_listings, poi_csv_scan
WITH listed AS (
    SELECT 'poi_places' AS source_table, * FROM parsed_listings
    UNION ALL BY NAME
    SELECT 'poi_csv_records' AS source_table, * FROM poi_csv_scan
), stripped AS (
    SELECT * REPLACE (regexp_replace(feature_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS feature_name),
           lower(concat_ws(chr(10), faci_dom, facility_t, theme)) AS kinds
    FROM listed
)
SELECT source_table, row_no, feature_name,
       regexp_replace(regexp_replace(lower(coalesce(feature_name, '')), '[^\pL\pN_\pZ\t-\r\x85]', '', 'g'),
                      '[\pZ\t-\r\x85]+', ' ', 'g') AS feature_name_norm,
       CASE WHEN regexp_matches(kinds, 'museum|theater|library|culture|historic|landmark') THEN 'culture_attraction'
            WHEN regexp_matches(kinds, 'park|garden|recreation|playground|beach') THEN 'park_recreation'
            WHEN regexp_matches(kinds, 'station|terminal|airport|ferry|transit|transport') THEN 'transport_hub'
            WHEN regexp_matches(kinds, 'school|college|education|university') THEN 'education'
            WHEN regexp_matches(kinds, 'hospital|clinic|health') THEN 'health'
            WHEN regexp_matches(kinds, 'government|civic|court|police|fire') THEN 'civic_public_service'
            ELSE 'other'
       END AS poi_category,
       latitude, longitude,
       round_even(latitude * 1e6, 0) / 1e6 AS lat_round,
       round_even(longitude * 1e6, 0) / 1e6 AS lon_round,
       latitude BETWEEN 40.4 AND 41.0 AND longitude BETWEEN -74.3 AND -73.6 AS in_box
FROM stripped

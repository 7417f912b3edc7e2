-- uses: first_listings
SELECT source_table, row_no, feature_name, poi_category, latitude, longitude,
       bool_or(source_table = 'poi_csv_records') OVER place AS in_later_export
FROM first_listings
WINDOW place AS (PARTITION BY feature_name_norm, lat_round, lon_round)
QUALIFY source_table = 'poi_places' OR count(*) OVER place = 1

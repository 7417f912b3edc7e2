-- uses: first_listings
SELECT row_no, feature_name, feature_name_norm, poi_category, latitude, longitude, listings
FROM first_listings
WHERE source_table = 'poi_places'

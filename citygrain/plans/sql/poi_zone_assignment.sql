-- uses: first_listings, listing_zones
SELECT row_no, feature_name, poi_category, taxi_zone_id
FROM first_listings LEFT JOIN listing_zones USING (source_table, row_no)
WHERE source_table = 'poi_places'

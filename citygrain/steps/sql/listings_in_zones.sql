-- uses: listing_zones
SELECT row_no, taxi_zone_id FROM listing_zones WHERE source_table = 'poi_places'

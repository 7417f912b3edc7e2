-- uses: described_listings
SELECT row_no, feature_name, feature_name_norm FROM described_listings WHERE source_table = 'poi_places'

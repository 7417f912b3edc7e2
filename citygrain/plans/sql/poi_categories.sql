-- uses: described_listings
SELECT row_no, poi_category FROM described_listings WHERE source_table = 'poi_places'

-- uses: described_listings
SELECT row_no, lat_round, lon_round FROM described_listings WHERE source_table = 'poi_places'

-- uses: projected_listings
SELECT row_no, x, y FROM projected_listings WHERE source_table = 'poi_places'

-- uses: first_listings
SELECT * EXCLUDE (source_table, in_box) FROM first_listings WHERE source_table = 'poi_csv_records'

-- uses: described_listings
SELECT row_no, feature_name FROM described_listings WHERE source_table = 'poi_csv_records'

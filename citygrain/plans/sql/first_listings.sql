-- uses: described_listings
SELECT *, count(*) OVER place AS listings
FROM described_listings
WHERE in_box
WINDOW place AS (PARTITION BY source_table, feature_name_norm, lat_round, lon_round)
QUALIFY row_no = min(row_no) OVER place

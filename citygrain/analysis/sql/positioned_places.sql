-- uses: poi_deduplicated, poi_reprojected
SELECT * FROM poi_deduplicated JOIN poi_reprojected USING (row_no)

-- uses: poi_join_audit
SELECT * EXCLUDE (input_rows, parsed_rows, in_box_rows) FROM poi_join_audit

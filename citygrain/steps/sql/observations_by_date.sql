-- uses: typed_observations
SELECT * FROM typed_observations ORDER BY date NULLS LAST, row_no

-- uses: typed_observations
SELECT * FROM typed_observations QUALIFY row_no = max(row_no) OVER (PARTITION BY station, date)

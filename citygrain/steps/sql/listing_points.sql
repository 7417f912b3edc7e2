-- uses: parsed_listings
SELECT row_no, longitude AS x, latitude AS y FROM parsed_listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL

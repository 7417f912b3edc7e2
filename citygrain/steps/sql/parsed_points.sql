-- uses: parsed_listings
SELECT row_no, latitude, longitude FROM parsed_listings

-- uses: reissues_harmonized
SELECT row_no, date, pickup_location_id::BIGINT AS taxi_zone_id FROM reissues_harmonized

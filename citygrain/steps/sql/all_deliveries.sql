-- uses: reissues_harmonized, delivered_trips
SELECT * FROM reissues_harmonized UNION ALL BY NAME SELECT * FROM delivered_trips

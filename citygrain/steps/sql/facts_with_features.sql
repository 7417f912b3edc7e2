-- uses: zone_date_clean, poi_zone_features
SELECT * FROM zone_date_clean LEFT JOIN poi_zone_features USING (taxi_zone_id)

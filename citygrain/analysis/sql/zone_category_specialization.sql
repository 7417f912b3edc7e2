-- uses: poi_zone_features
SELECT taxi_zone_id, replace(name, 'poi_count_', '') AS poi_category, places, places / total AS zone_share,
       zone_share / nullif(sum(places) OVER city / sum(total) OVER city, 0) AS location_quotient,
       places * sum(total) OVER city > total * sum(places) OVER city AS specialized,
       (rank() OVER (PARTITION BY name ORDER BY places DESC))::INT AS zone_rank
FROM (SELECT * RENAME (poi_count_total AS total) FROM poi_zone_features)
UNPIVOT (places FOR name IN (COLUMNS('^poi_count_')))
WINDOW city AS (PARTITION BY name)

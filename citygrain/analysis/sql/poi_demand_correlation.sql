-- uses: zone_category_specialization, kept_trips, trip_modes
WITH observed AS (
    SELECT trip_mode, poi_category, places AS x, coalesce(n, 0) AS y
    FROM (SELECT * FROM zone_category_specialization, trip_modes WHERE taxi_zone_id BETWEEN 1 AND 263)
    LEFT JOIN (SELECT taxi_zone_id, trip_mode, count(*) AS n FROM kept_trips GROUP BY ALL)
    USING (taxi_zone_id, trip_mode)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trip_mode, poi_category ORDER BY x) AS x_at,
           row_number() OVER (PARTITION BY trip_mode, poi_category ORDER BY y) AS y_at
    FROM observed
), ranked AS (
    SELECT *, avg(x_at) OVER (PARTITION BY trip_mode, poi_category, x) AS x_rank,
           avg(y_at) OVER (PARTITION BY trip_mode, poi_category, y) AS y_rank
    FROM numbered
)
SELECT trip_mode, poi_category, count(x) AS zones,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS pearson,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x_rank, y_rank) END AS spearman
FROM (SELECT trip_mode, unnest(['culture_attraction', 'park_recreation', 'transport_hub', 'education', 'health',
                                'civic_public_service', 'other']) AS poi_category
      FROM trip_modes)
LEFT JOIN ranked USING (trip_mode, poi_category)
GROUP BY trip_mode, poi_category

-- uses: delivered_trips, trip_modes, daily_weather, described_listings
WITH candidates AS (
    SELECT trip_mode || unnest(['.pickup_location_id', '.dropoff_location_id', '.date']) AS name,
           unnest(['zone', 'zone', 'date']) AS domain
    FROM trip_modes
    UNION ALL
    VALUES ('taxi_zones.locationid', 'zone'), ('weather.date', 'date'),
           ('poi_places.name', 'name'), ('poi_csv_records.name', 'name')
), cells AS (
    SELECT trip_mode || unnest(['.pickup_location_id', '.dropoff_location_id', '.date']) AS name,
           unnest([pickup_location_id::TEXT, dropoff_location_id::TEXT, date::TEXT]) AS value
    FROM delivered_trips
    UNION ALL SELECT 'taxi_zones.locationid', locationid::TEXT FROM taxi_zones
    UNION ALL SELECT 'weather.date', date::TEXT FROM daily_weather
    UNION ALL SELECT source_table || '.name', nullif(feature_name_norm, '') FROM described_listings
), counted AS (
    SELECT name, value, count(*) AS n FROM cells GROUP BY ALL
), totals AS (
    SELECT name, domain, count(value) AS kinds, sum(n) AS n FROM candidates LEFT JOIN counted USING (name) GROUP BY ALL
), shared AS (
    SELECT a.name AS a_name, b.name AS b_name, count(*) AS kinds, sum(a.n) AS n
    FROM counted a JOIN counted b USING (value)
    GROUP BY ALL
)
SELECT a.name AS left_column, b.name AS right_column, a.domain, a.kinds AS left_distinct, b.kinds AS right_distinct,
       coalesce(s.kinds, 0) AS shared_distinct, shared_distinct / nullif(a.kinds, 0) AS containment,
       shared_distinct / nullif(a.kinds + b.kinds - shared_distinct, 0) AS jaccard,
       coalesce(s.n, 0) / a.n AS row_coverage
FROM totals a
JOIN totals b ON a.domain = b.domain AND a.name <> b.name
LEFT JOIN shared s ON a_name = a.name AND b_name = b.name

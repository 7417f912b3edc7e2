-- uses: kept_trips, trip_modes
WITH changes AS (
    SELECT trip_mode, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS change
    FROM kept_trips
    WHERE duration > 0
    UNION ALL
    SELECT trip_mode, unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)), 0 FROM trip_modes
), levels AS (
    SELECT trip_mode, moment, sum(change) OVER (PARTITION BY trip_mode ORDER BY moment) AS under_way FROM changes
)
SELECT trip_mode, moment::DATE AS date, max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM levels
WHERE year(moment) = 2025 AND under_way > 0
GROUP BY ALL

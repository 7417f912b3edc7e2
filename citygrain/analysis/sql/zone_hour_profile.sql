-- uses: kept_trips
WITH slots AS (
    SELECT taxi_zone_id, (slot // 24)::INT AS weekend, (slot % 24)::INT AS pickup_hour
    FROM (SELECT taxi_zone_id, unnest(range(48)) AS slot FROM kept_trips GROUP BY taxi_zone_id)
), counted AS (
    SELECT taxi_zone_id, weekend, pickup_hour, count(date) AS trips
    FROM slots
    LEFT JOIN (SELECT *, hour(pickup_datetime)::INT AS pickup_hour FROM kept_trips)
    USING (taxi_zone_id, weekend, pickup_hour)
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY taxi_zone_id) AS zone_share,
       row_number() OVER (PARTITION BY taxi_zone_id ORDER BY trips DESC, weekend, pickup_hour) = 1 AS is_peak
FROM counted

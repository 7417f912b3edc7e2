-- uses: daily_pickups, neighbor_pairs
WITH centered AS (
    SELECT date, taxi_zone_id, trips, trips - avg(trips) OVER (PARTITION BY date) AS z
    FROM daily_pickups
    WHERE taxi_zone_id IN (SELECT locationid FROM taxi_zones)
), products AS (
    SELECT a.date, avg(a.z * b.z) AS together
    FROM centered a
    JOIN neighbor_pairs USING (taxi_zone_id)
    JOIN centered b ON b.taxi_zone_id = neighbor AND b.date = a.date
    GROUP BY a.date
)
SELECT date, coalesce(total, 0)::BIGINT AS trips, together / nullif(spread, 0) AS morans_i
FROM (SELECT DISTINCT date FROM daily_pickups)
LEFT JOIN (SELECT date, sum(trips) AS total, avg(z * z) AS spread FROM centered GROUP BY date) USING (date)
LEFT JOIN products USING (date)

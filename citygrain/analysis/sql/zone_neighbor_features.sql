-- uses: neighbor_pairs, zone_totals
SELECT own.taxi_zone_id, count(neighbor) AS neighbors,
       coalesce(string_agg(neighbor, ',' ORDER BY neighbor), '') AS neighbor_ids,
       coalesce(sum(other.attractions), 0)::BIGINT AS neighbor_attractions,
       avg(other.pickups) AS neighbor_mean_pickups
FROM zone_totals own
LEFT JOIN neighbor_pairs USING (taxi_zone_id)
LEFT JOIN zone_totals other ON other.taxi_zone_id = neighbor
GROUP BY own.taxi_zone_id

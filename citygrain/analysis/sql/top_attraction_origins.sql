-- uses: kept_trips, attraction_zones
SELECT taxi_zone_id, weekend,
       (row_number() OVER (PARTITION BY taxi_zone_id, weekend ORDER BY trips DESC, origin_zone_id))::INT AS origin_rank,
       origin_zone_id, trips, trips / sum(trips) OVER (PARTITION BY taxi_zone_id, weekend) AS arrival_share
FROM (SELECT dropoff_location_id AS taxi_zone_id, weekend, pickup_location_id AS origin_zone_id, count(*) AS trips
      FROM kept_trips
      WHERE dropoff_location_id <> pickup_location_id
        AND dropoff_location_id IN (SELECT taxi_zone_id FROM attraction_zones)
      GROUP BY ALL)
QUALIFY origin_rank <= 5

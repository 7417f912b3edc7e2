-- uses: daily_pickups
SELECT date, taxi_zone_id, trips, usual_trips,
       (trips - usual_trips)
           / greatest(median(abs(trips - usual_trips)) OVER (PARTITION BY taxi_zone_id, weekend), 1) AS score,
       prcp, snow
FROM (SELECT *, median(trips::DOUBLE) OVER (PARTITION BY taxi_zone_id, weekend) AS usual_trips FROM daily_pickups)
QUALIFY abs(score) >= 5

-- uses: kept_trips
WITH trips AS (
    SELECT *, coalesce(known_borough, 'Unknown') AS borough, month(date)::INT AS pickup_month
    FROM kept_trips
    LEFT JOIN (SELECT locationid AS taxi_zone_id, min(borough) AS known_borough FROM taxi_zones GROUP BY ALL)
    USING (taxi_zone_id)
), totals AS (
    SELECT borough, pickup_month, trip_mode, count(*) AS trips, sum(total_amount) AS total_amount_sum,
           sum(driver_pay) AS driver_pay_sum, sum(cbd_congestion_fee) AS cbd_congestion_fee_sum
    FROM trips
    GROUP BY CUBE (borough, pickup_month, trip_mode)
    HAVING count(*) > 0
)
SELECT *, trips / sum(trips) FILTER (trip_mode IS NULL) OVER (PARTITION BY borough, pickup_month) AS mode_share
FROM totals

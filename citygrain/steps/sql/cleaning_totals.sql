-- uses: trip_cleaning_audit
SELECT sum(rows_before)::BIGINT AS rows_before, sum(rows_after)::BIGINT AS rows_after, min(first_date) AS first_date,
       max(last_date) AS last_date, sum(dropoff_zones_nulled)::BIGINT AS dropoff_zones_nulled
FROM trip_cleaning_audit

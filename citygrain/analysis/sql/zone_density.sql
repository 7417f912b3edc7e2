-- uses: zone_segments, zone_totals
WITH rings AS (
    SELECT taxi_zone_id, if(ring_no = 1, 1, -1) AS role, fsum((x1 + x2) * (y2 - y1)) / 2 AS signed_area,
           fsum((x1 * x1 + x1 * x2 + x2 * x2) * (y2 - y1)) / 6 / signed_area AS x,
           fsum((y1 * y1 + y1 * y2 + y2 * y2) * (x1 - x2)) / 6 / signed_area AS y
    FROM zone_segments
    GROUP BY taxi_zone_id, shape_no, polygon_no, ring_no
), zones AS (
    SELECT taxi_zone_id, sum(area) / 27878400 AS area_sq_miles,
           sum(area * x) / nullif(sum(area), 0) AS centroid_x, sum(area * y) / nullif(sum(area), 0) AS centroid_y
    FROM (SELECT *, role * abs(signed_area) AS area FROM rings)
    GROUP BY taxi_zone_id
)
SELECT zones.*, places / nullif(area_sq_miles, 0) AS places_per_sq_mile,
       attractions / nullif(area_sq_miles, 0) AS attractions_per_sq_mile,
       pickups / nullif(area_sq_miles, 0) AS pickups_per_sq_mile
FROM zones JOIN zone_totals USING (taxi_zone_id)

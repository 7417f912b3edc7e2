-- uses: positioned_places
WITH RECURSIVE sights AS (
    SELECT * FROM positioned_places WHERE poi_category = 'culture_attraction'
), near AS (
    SELECT a.row_no AS one, b.row_no AS other
    FROM sights a JOIN sights b ON sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 500
), cores AS (
    SELECT one AS row_no FROM near GROUP BY one HAVING count(*) >= 4
), from_cores AS (
    SELECT * FROM near WHERE one IN (SELECT row_no FROM cores)
), reached AS (
    SELECT row_no, row_no AS origin FROM cores
    UNION
    SELECT other, origin FROM reached JOIN from_cores ON one = row_no WHERE origin <= one
), labelled AS (
    SELECT row_no, min(origin) AS hotspot_id FROM sights LEFT JOIN reached USING (row_no) GROUP BY row_no
)
SELECT row_no,
       CASE WHEN row_no IN (SELECT row_no FROM cores) THEN 'core' WHEN hotspot_id IS NULL THEN 'noise' ELSE 'border' END
           AS point_role,
       hotspot_id, nullif(count(hotspot_id) OVER (PARTITION BY hotspot_id), 0) AS hotspot_size
FROM labelled

-- uses: positioned_places
WITH RECURSIVE links AS (
    SELECT a.row_no AS one, b.row_no AS other
    FROM positioned_places a JOIN positioned_places b USING (feature_name_norm)
    WHERE feature_name_norm <> '' AND sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 100
), reached AS (
    SELECT row_no, row_no AS origin FROM positioned_places
    UNION
    SELECT other, origin FROM reached JOIN links ON one = row_no WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY entity_id) AS entity_size
FROM (SELECT row_no, min(origin) AS entity_id FROM reached GROUP BY row_no)

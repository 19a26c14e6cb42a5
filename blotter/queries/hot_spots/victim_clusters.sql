-- Density clustering by brute force over the distinct places.
WITH RECURSIVE places AS MATERIALIZED (
    SELECT x, y, count(*) AS weight, min(cartodb_id) AS place FROM victims_in_city GROUP BY x, y
), near AS MATERIALIZED (
    SELECT a.place, b.place AS other, sum(b.weight) OVER (PARTITION BY a.place) >= 20 AS is_core
    FROM places a JOIN places b ON b.x >= a.x - 201 AND b.x <= a.x + 201
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 200
), reached AS (
    SELECT DISTINCT place AS start, place FROM near WHERE is_core
    UNION SELECT start, other FROM reached JOIN near USING (place) WHERE is_core AND place >= start
)
SELECT cartodb_id,
       CASE WHEN is_core THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS role,
       cluster_id
FROM victims_in_city JOIN places USING (x, y)
JOIN (SELECT DISTINCT place, is_core FROM near) USING (place)
LEFT JOIN (SELECT place, min(start) AS cluster_id FROM reached GROUP BY place) USING (place)

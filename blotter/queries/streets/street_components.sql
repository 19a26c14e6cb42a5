-- The connected pieces of the network, grown from each line that no neighbour undercuts.
WITH RECURSIVE tips AS (
    SELECT objectid, unnest([geom[1], geom[-1]]) AS tip FROM street_network WHERE geom IS NOT NULL
), touching AS MATERIALIZED (
    SELECT DISTINCT a.objectid, b.objectid AS other FROM tips a JOIN tips b USING (tip)
), reached AS (
    SELECT objectid AS start, objectid FROM touching GROUP BY objectid HAVING min(other) = objectid
    UNION SELECT start, other FROM reached JOIN touching USING (objectid) WHERE other > start
)
SELECT objectid, min(start) AS component_id,
       count(*) OVER (PARTITION BY min(start)) AS component_size
FROM reached GROUP BY objectid

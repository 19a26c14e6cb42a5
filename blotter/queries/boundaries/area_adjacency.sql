-- The pairs of features of a layer that have an edge in common.
WITH edges AS (
    SELECT DISTINCT feature_id, layer, least(tail, head) AS low, greatest(tail, head) AS high,
           sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS feet
    FROM area_edges WHERE tail != head AND layer != 'city'
)
SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, layer, count(*) AS n_edges,
       sum(a.feet) AS shared_ft
FROM edges a JOIN edges b USING (layer, low, high)
WHERE a.feature_id < b.feature_id
GROUP BY ALL

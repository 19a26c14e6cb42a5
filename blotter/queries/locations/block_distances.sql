-- By brute force: the blocks within 200 feet of each point, and its nearest block in any case.
WITH used AS (
    SELECT geom.x AS lon, geom.y AS lat FROM raw_victims
    UNION SELECT lon, lat FROM location_backfill
), pairs AS (
    SELECT lon, lat, segment_id, (x2 - x1) ^ 2 + (y2 - y1) ^ 2 AS squared,
           CASE WHEN squared = 0 THEN 0 ELSE
               least(1, greatest(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / squared))
           END AS t,
           sqrt((x1 + t * (x2 - x1) - x) ^ 2 + (y1 + t * (y2 - y1) - y) ^ 2) AS to_edge
    FROM planar_points JOIN used USING (lon, lat) JOIN block_edges ON true
), distances AS (
    SELECT lon, lat, segment_id, min(to_edge) AS distance,
           min(to_edge) <= min(min(to_edge)) OVER (PARTITION BY lon, lat) + 1e-6 AS ties
    FROM pairs GROUP BY lon, lat, segment_id
    QUALIFY ties OR distance < 200
)
SELECT *, segment_id = min(segment_id) FILTER (ties) OVER (PARTITION BY lon, lat) AS is_nearest
FROM distances

-- The vertex count and bounds of each street block and boundary feature.
WITH bounds AS (
    SELECT objectid, min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north
    FROM street_vertices_lonlat GROUP BY objectid
)
SELECT 'streets' AS layer, segment_id AS feature_id, street_name AS label, block_number,
       count(objectid) + least(count(objectid), 1) AS n_vertices,
       min(west) AS min_lon, min(south) AS min_lat, max(east) AS max_lon, max(north) AS max_lat
FROM street_blocks LEFT JOIN block_edges USING (segment_id) LEFT JOIN bounds USING (objectid)
GROUP BY segment_id, street_name, block_number
UNION ALL
SELECT layer, feature_id, label, NULL, n_vertices,
       min(tail.x), min(tail.y), max(tail.x), max(tail.y)
FROM boundary_layers LEFT JOIN area_edges USING (layer, feature_id)
GROUP BY layer, feature_id, label, n_vertices

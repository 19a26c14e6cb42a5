-- Every edge of every boundary feature, and of the city limits as the layer 'city', in feet.
WITH areas AS (
    SELECT feature_id, layer, geom FROM boundaries
    UNION ALL SELECT feature_id, 'city', geom FROM city_limits
), polygons AS (
    SELECT feature_id, layer, generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS rings
    FROM areas
), rings AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
    FROM polygons
), edges AS (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head FROM rings
)
SELECT e.*, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM edges e
JOIN planar_points a ON a.lon = e.tail.x AND a.lat = e.tail.y
JOIN planar_points b ON b.lon = e.head.x AND b.lat = e.head.y

-- Each network vertex in degrees; the latitude is found by fixed-point iteration.
WITH vertices AS (
    SELECT objectid, (generate_subscripts(geom, 1) - 1)::INT AS vertex_no, unnest(geom) AS p
    FROM street_network
), polar AS (
    SELECT *, (sqrt((p.x - apex_x) ^ 2 + (apex_y - p.y) ^ 2) / k) ^ (1 / n) AS t
    FROM vertices JOIN state_plane ON true
)
SELECT objectid, vertex_no, degrees(atan2(p.x - apex_x, apex_y - p.y) / n) - 77.75 AS lon,
       degrees(list_reduce(range(10)::DOUBLE[], lambda phi, step:
           pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)))) AS lat
FROM polar

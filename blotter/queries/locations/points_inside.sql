-- Each victim or crime report point with each area that has it strictly inside.
WITH used AS (
    SELECT geom.x AS lon, geom.y AS lat FROM raw_victims
    UNION SELECT geom.x, geom.y FROM crime_incidents
), points AS (
    SELECT * FROM planar_points JOIN used USING (lon, lat)
)
SELECT lon, lat, layer, feature_id
FROM points JOIN area_edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
GROUP BY ALL
HAVING count(*) FILTER ((y1 > y) != (y2 > y) AND x > x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
   AND NOT bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                   AND x BETWEEN least(x1, x2) AND greatest(x1, x2))

-- Every usable coordinate pair of the sources, in degrees and in feet.
WITH points AS (
    SELECT geom AS p FROM raw_victims
    UNION SELECT geom FROM crime_incidents
    UNION SELECT unnest(flatten(flatten(geom))) FROM boundaries
    UNION SELECT unnest(flatten(flatten(geom))) FROM city_limits
), polar AS (
    SELECT p.x AS lon, p.y AS lat, apex_x, apex_y, e * sin(radians(p.y)) AS e_sin,
           k * (tan(pi() / 4 - radians(p.y) / 2)
                * ((1 + e_sin) / (1 - e_sin)) ^ (e / 2)) ^ n AS rho,
           n * radians(p.x + 77.75 - CASE WHEN p.x + 77.75 > 180 THEN 360 ELSE 0 END) AS theta
    FROM points JOIN state_plane ON true
    WHERE abs(p.x) <= 180 AND abs(p.y) < 90
)
SELECT lon, lat, apex_x + rho * sin(theta) AS x, apex_y - rho * cos(theta) AS y FROM polar

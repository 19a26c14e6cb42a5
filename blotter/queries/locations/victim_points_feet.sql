-- Each victim's own point in feet.
SELECT cartodb_id, p.x AS x_ft, p.y AS y_ft
FROM raw_victims v LEFT JOIN planar_points p ON p.lon = v.geom.x AND p.lat = v.geom.y

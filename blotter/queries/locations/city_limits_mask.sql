-- Each victim's point, if it is inside the city.
SELECT cartodb_id, c.lon IS NOT NULL AS inside, c.lon, c.lat
FROM raw_victims v
LEFT JOIN (SELECT DISTINCT lon, lat FROM points_inside WHERE layer = 'city') c
       ON c.lon = v.geom.x AND c.lat = v.geom.y

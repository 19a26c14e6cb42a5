-- Every straight piece of every network line.
SELECT objectid, tail.x AS x1, tail.y AS y1, head.x AS x2, head.y AS y2,
       sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS feet
FROM (SELECT objectid, unnest(geom[:-2]) AS tail, unnest(geom[2:]) AS head FROM street_network)

-- The coordinates that hold at least 0.15% of the usable points.
SELECT geom.x AS lon, geom.y AS lat, count(*) AS approx_victims
FROM raw_victims WHERE abs(geom.x) <= 180 AND abs(geom.y) < 90 GROUP BY 1, 2
QUALIFY approx_victims >= 0.0015 * sum(count(*)) OVER ()

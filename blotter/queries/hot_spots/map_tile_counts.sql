-- Victims and deaths per web map tile.
SELECT zoom::INT AS zoom, floor(2 ^ zoom * (lon + 180) / 360)::INT AS tile_x,
       floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y,
       count(*) AS n_victims, count(*) FILTER (fatal) AS n_fatal
FROM (SELECT *, unnest(range(8, 19)) AS zoom FROM victims_in_city) GROUP BY ALL

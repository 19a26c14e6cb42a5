-- Each crime report once, with its normalised key and its point if that is usable.
SELECT DISTINCT objectid,
       CASE WHEN abs(TRY_CAST(dc_key AS DOUBLE)) < 1e15
            THEN trunc(TRY_CAST(dc_key AS DOUBLE))::BIGINT::VARCHAR END AS dc_key,
       p.lon, p.lat
FROM crime_incidents c LEFT JOIN planar_points p ON p.lon = c.geom.x AND p.lat = c.geom.y

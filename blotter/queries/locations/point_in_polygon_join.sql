-- Each crime report with each boundary feature that holds it.
SELECT objectid, feature_id, layer, (count(*) OVER hits)::INT AS n_matches,
       feature_id = min(feature_id) OVER hits AS is_first
FROM crime_reports JOIN points_inside USING (lon, lat)
WHERE layer != 'city'
WINDOW hits AS (PARTITION BY objectid, layer)

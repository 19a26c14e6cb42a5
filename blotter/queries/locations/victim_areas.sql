-- The label of each layer's first feature around each victim.
WITH firsts AS (
    SELECT lon, lat, layer, label FROM points_inside JOIN boundary_layers USING (feature_id, layer)
    QUALIFY feature_id = min(feature_id) OVER (PARTITION BY lon, lat, layer)
), labelled AS (
    SELECT cartodb_id, b.lon, b.lat,
           max(label) FILTER (layer = 'zip_code') AS zip_code,
           max(label) FILTER (layer = 'council_district') AS council_district,
           max(label) FILTER (layer = 'police_district') AS police_district,
           max(label) FILTER (layer = 'neighborhood') AS neighborhood,
           max(label) FILTER (layer = 'school_name') AS school_name,
           max(label) FILTER (layer = 'house_district') AS house_district,
           max(label) FILTER (layer = 'senate_district') AS senate_district
    FROM location_backfill b LEFT JOIN firsts USING (lon, lat)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN neighborhood IS NOT NULL THEN lon END AS lon,
                  CASE WHEN neighborhood IS NOT NULL THEN lat END AS lat)
FROM labelled

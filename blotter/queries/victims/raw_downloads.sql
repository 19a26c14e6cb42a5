-- The raw victims of today's download and of the earlier one.
SELECT 'current' AS origin, 0 AS page_id, 0 AS feature_no, cartodb_id, agency_id, dc_key, date_,
       time_, race, latino, sex, age, fatal, geom.x AS x, geom.y AS y
FROM raw_victims
UNION ALL BY NAME
SELECT 'prior' AS origin, * FROM geojson_scan

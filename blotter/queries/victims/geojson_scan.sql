-- The features of the valid documents of the earlier download.
WITH pages AS (
    SELECT page_id,
           json_extract(CASE WHEN json_valid(geojson) THEN geojson END, '$.features[*]') AS found
    FROM prior_download
), features AS (
    SELECT page_id, (generate_subscripts(found, 1) - 1)::INT AS feature_no, unnest(found) AS f
    FROM pages
)
SELECT page_id, feature_no,
       (f ->> '$.properties.cartodb_id')::BIGINT AS cartodb_id,
       (f ->> '$.properties.agency_id')::BIGINT AS agency_id,
       f ->> '$.properties.dc_key' AS dc_key,
       f ->> '$.properties.date_' AS date_,
       f ->> '$.properties.time_' AS time_,
       f ->> '$.properties.race' AS race,
       (f ->> '$.properties.latino')::INT AS latino,
       f ->> '$.properties.sex' AS sex,
       f ->> '$.properties.age' AS age,
       (f ->> '$.properties.fatal')::INT AS fatal,
       CASE WHEN (f ->> '$.geometry.type') = 'Point'
            THEN (f ->> '$.geometry.coordinates[0]')::DOUBLE END AS x,
       CASE WHEN (f ->> '$.geometry.type') = 'Point'
            THEN (f ->> '$.geometry.coordinates[1]')::DOUBLE END AS y
FROM features

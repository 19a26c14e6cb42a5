-- The pages that are not valid JSON with a features array.
SELECT page_id, geojson FROM prior_download
WHERE json_type(CASE WHEN json_valid(geojson) THEN geojson END, '$.features')
      IS DISTINCT FROM 'ARRAY'

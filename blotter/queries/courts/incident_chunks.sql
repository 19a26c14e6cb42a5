-- Each publishable incident's first victim in archive order, in ten chunks.
WITH archive AS (
    SELECT *, row_number() OVER (ORDER BY year(incident_at), incident_at DESC, cartodb_id) AS place
    FROM victims_clean ANTI JOIN schema_violations USING (cartodb_id)
)
SELECT dc_key, arg_min(cartodb_id, place) AS cartodb_id,
       row_number() OVER (ORDER BY min(place)) - 1 AS position,
       (ntile(10) OVER (ORDER BY min(place)) - 1)::INT AS chunk
FROM archive GROUP BY dc_key

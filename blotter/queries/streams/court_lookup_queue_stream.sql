-- The first victim of each incident to arrive.
SELECT c.dc_key, cartodb_id, agency_id, loaded_at AS queued_at
FROM victims_clean c JOIN raw_victims USING (cartodb_id) WHERE c.dc_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.dc_key ORDER BY loaded_at, cartodb_id) = 1

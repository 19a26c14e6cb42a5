-- The cleaned victims whose time is known, with their agency and arrival.
SELECT c.*, r.agency_id, r.loaded_at, r.time_, year(incident_at)::INT AS year,
       incident_at::DATE AS day
FROM victims_clean c JOIN raw_victims r USING (cartodb_id)
WHERE incident_at IS NOT NULL

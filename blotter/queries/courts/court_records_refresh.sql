-- The court records of the published incidents.
SELECT dc_key, chunk, r.* FROM incident_chunks JOIN court_records r ON '20' || dc_number = dc_key

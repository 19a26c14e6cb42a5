-- Whether each victim's incident has a court record.
SELECT cartodb_id, dc_key,
       EXISTS (SELECT 1 FROM court_records WHERE '20' || dc_number = dc_key) AS has_court_case
FROM victims_clean

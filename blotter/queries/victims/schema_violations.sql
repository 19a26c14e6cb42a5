-- The required fields that are missing or not allowed. Cleaning guarantees the other fields.
SELECT cartodb_id, 'dc_key' AS field, 'missing' AS rule, NULL::VARCHAR AS bad_value
FROM victims_clean WHERE dc_key IS NULL
UNION ALL
SELECT cartodb_id, 'date', 'missing', NULL FROM victims_clean WHERE date IS NULL
UNION ALL
SELECT cartodb_id, 'sex', 'missing', NULL FROM victims_clean WHERE sex IS NULL
UNION ALL
SELECT cartodb_id, 'sex', 'not_allowed', sex FROM victims_clean WHERE sex NOT IN ('M', 'F')

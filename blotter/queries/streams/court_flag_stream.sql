-- Each victim's court flag, and when both the victim and a record had arrived.
WITH cases AS (
    SELECT '20' || dc_number AS incident, min(fetched_at) AS fetched FROM court_records GROUP BY 1
)
SELECT cartodb_id, c.dc_key, fetched IS NOT NULL AS has_court_case,
       CASE WHEN has_court_case THEN greatest(loaded_at, fetched) END AS known_at
FROM victims_clean c JOIN raw_victims USING (cartodb_id)
LEFT JOIN cases ON incident = c.dc_key

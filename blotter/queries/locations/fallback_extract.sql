-- The reports of incidents that have a victim who is not inside the city.
SELECT * FROM crime_reports
WHERE dc_key IN (
    SELECT dc_key FROM victims_clean JOIN city_limits_mask USING (cartodb_id) WHERE NOT inside
)

-- Each victim's own point, or else that of the incident's first crime report.
WITH first_reports AS (
    SELECT * FROM crime_reports QUALIFY objectid = min(objectid) OVER (PARTITION BY dc_key)
)
SELECT cartodb_id,
       CASE WHEN inside THEN 'own' WHEN r.lon IS NOT NULL THEN 'fallback' ELSE 'none' END AS source,
       coalesce(m.lon, r.lon) AS lon, coalesce(m.lat, r.lat) AS lat
FROM victims_clean JOIN city_limits_mask m USING (cartodb_id)
LEFT JOIN first_reports r USING (dc_key)

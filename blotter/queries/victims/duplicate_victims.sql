-- The later entries among victims who agree in incident, time and description.
SELECT cartodb_id, dc_key, min(cartodb_id) OVER alike AS first_id, count(*) OVER alike AS group_size
FROM victims_clean WHERE dc_key IS NOT NULL AND incident_at IS NOT NULL
WINDOW alike AS (PARTITION BY dc_key, incident_at, race, sex, age, fatal)
QUALIFY cartodb_id > first_id

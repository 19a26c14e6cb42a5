-- The published victims as the yearly files hold them.
SELECT date[1:4]::INT AS year, * EXCLUDE (cartodb_id, lon, lat), lon, lat FROM victims_publish

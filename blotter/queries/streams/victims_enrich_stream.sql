-- The stream ends with the same victims as the batch job.
SELECT cartodb_id, dc_key, date, fatal, lon, lat, zip_code, council_district, police_district,
       neighborhood, school_name, house_district, senate_district, segment_id, has_court_case
FROM victims_publish

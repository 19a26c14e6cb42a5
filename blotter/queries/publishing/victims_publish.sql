-- The valid victims with all published fields.
SELECT cartodb_id, c.dc_key, race, sex, fatal, date, age_group, has_court_case, age, lon, lat,
       street_name, block_number::DOUBLE AS block_number, zip_code, council_district,
       police_district, neighborhood, school_name, house_district, senate_district, segment_id
FROM victims_clean c
JOIN court_case_flag USING (cartodb_id)
JOIN victim_areas USING (cartodb_id)
JOIN victim_streets USING (cartodb_id)
ANTI JOIN schema_violations USING (cartodb_id)

-- Victims, deaths, court cases and incidents per layer, label and year.
WITH labels AS (
    SELECT * FROM victim_areas UNPIVOT (label FOR layer IN (
        zip_code, council_district, police_district, neighborhood, school_name, house_district,
        senate_district))
)
SELECT layer, label, year, count(*) AS n_victims, count(*) FILTER (fatal) AS n_fatal,
       count(*) FILTER (has_court_case) AS n_with_case, count(DISTINCT v.dc_key) AS n_incidents
FROM labels JOIN dated_victims v USING (cartodb_id) JOIN court_case_flag USING (cartodb_id)
GROUP BY ALL

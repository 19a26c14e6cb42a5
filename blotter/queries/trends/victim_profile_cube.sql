-- Counts for every combination of year, race, sex and age group.
WITH victims AS (
    SELECT coalesce(year(incident_at)::VARCHAR, 'Unknown') AS y, race AS r,
           CASE WHEN sex IN ('M', 'F') THEN sex ELSE 'Unknown' END AS s, age_group AS a,
           fatal, has_court_case, c.dc_key
    FROM victims_clean c JOIN court_case_flag USING (cartodb_id)
)
SELECT coalesce(y, 'ALL') AS year, coalesce(r, 'ALL') AS race, coalesce(s, 'ALL') AS sex,
       coalesce(a, 'ALL') AS age_group, count(*) AS n_victims, count(*) FILTER (fatal) AS n_fatal,
       count(*) FILTER (has_court_case) AS n_with_case, count(DISTINCT dc_key) AS n_incidents
FROM victims GROUP BY CUBE (y, r, s, a)

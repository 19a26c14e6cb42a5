-- Victims rolled up to incidents.
SELECT dc_key, count(*) AS n_victims, count(*) FILTER (fatal) AS n_fatal,
       count(*) FILTER (age <= 17) AS n_minors,
       min(incident_at) AS first_at, max(incident_at) AS last_at
FROM victims_clean WHERE dc_key IS NOT NULL GROUP BY dc_key

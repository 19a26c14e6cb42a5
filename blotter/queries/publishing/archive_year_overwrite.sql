-- Today's years, and the years that only the earlier download has.
SELECT year(incident_at)::INT AS year, origin, count(*) AS n_rows,
       count(DISTINCT dc_key) AS n_incidents, count(*) FILTER (fatal) AS n_fatal
FROM (
    SELECT 'current' AS origin, incident_at, dc_key, fatal FROM victims_clean
    UNION ALL SELECT 'prior', incident_at, dc_key, fatal FROM earlier_victims_clean
)
WHERE incident_at IS NOT NULL GROUP BY 1, 2
QUALIFY origin = 'current' OR count(*) OVER (PARTITION BY year) = 1

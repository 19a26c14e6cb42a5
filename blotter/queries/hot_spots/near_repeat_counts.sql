-- For each incident, the others within 400 feet in the 14 days before.
WITH incidents AS (
    SELECT dc_key, x, y, incident_at::DATE AS day FROM victims_in_city
    WHERE dc_key IS NOT NULL AND incident_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dc_key ORDER BY incident_at, cartodb_id) = 1
), priors AS (
    SELECT a.dc_key, count(*) AS n, min(a.day - b.day)::INT AS days_since
    FROM incidents a JOIN incidents b ON b.day >= a.day - 14 AND b.day < a.day
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 400 GROUP BY a.dc_key
)
SELECT dc_key, day, coalesce(n, 0) AS n_prior, days_since
FROM incidents LEFT JOIN priors USING (dc_key)

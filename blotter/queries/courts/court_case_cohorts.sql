-- How each year's fatal and non-fatal incidents fare in court.
SELECT year(first_at)::INT AS year, n_fatal > 0 AS fatal, count(*) AS n_incidents,
       count(*) FILTER (n_records > 0) AS n_with_case,
       count(*) FILTER (days_to_case BETWEEN 0 AND 30) AS within_30,
       count(*) FILTER (days_to_case BETWEEN 0 AND 365) AS within_365,
       median(days_to_case) FILTER (days_to_case >= 0) AS median_days,
       n_with_case / n_incidents AS case_rate
FROM incident_rollup JOIN incident_court_summary USING (dc_key)
WHERE first_at IS NOT NULL GROUP BY 1, 2

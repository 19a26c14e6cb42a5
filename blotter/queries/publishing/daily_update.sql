-- The size and stamp of each dataset after a daily refresh.
SELECT *, CASE WHEN dataset != 'meta' THEN '2025-02-01 11:15:00' END AS last_updated
FROM (
    SELECT 'daily_totals' AS dataset, count(*) AS n_rows FROM homicide_totals_update
    UNION ALL SELECT 'homicide_totals', count(*) FROM yearly_totals_export
    UNION ALL SELECT 'shootings_' || date[1:4], count(*) FROM victims_publish GROUP BY 1
    UNION ALL SELECT 'quarantine', count(DISTINCT cartodb_id) FROM schema_violations
    UNION ALL SELECT 'data_years', count(DISTINCT date[1:4]) FROM victims_publish
    UNION ALL SELECT 'cumulative_victims', count(*) FROM cumulative_daily_victims
    UNION ALL SELECT 'meta', count(*) FROM freshness_upsert
)

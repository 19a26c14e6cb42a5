-- The annual totals that differ from the agency's previous statement of that year.
SELECT snapshot_id, year, agency_id, fetched_at,
       lag(annual) OVER (PARTITION BY agency_id, year ORDER BY fetched_at, snapshot_id)
           AS old_annual,
       annual AS new_annual
FROM page_totals JOIN stats_pages USING (snapshot_id, agency_id)
WHERE annual IS NOT NULL
QUALIFY old_annual != new_annual

-- Fatal victims beside the latest official annual total.
WITH official AS (
    SELECT agency_id, year, last(annual ORDER BY fetched_at, snapshot_id) AS homicides
    FROM page_totals JOIN stats_pages USING (snapshot_id, agency_id)
    WHERE annual IS NOT NULL GROUP BY ALL
), deaths AS (
    SELECT agency_id, year, count(*) AS n FROM dated_victims WHERE fatal GROUP BY ALL
)
SELECT agency_id, year, homicides, coalesce(n, 0) AS n_fatal,
       n_fatal / nullif(homicides, 0) AS share
FROM official FULL JOIN deaths USING (agency_id, year)

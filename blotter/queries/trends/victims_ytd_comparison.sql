-- Each agency's yearly victims up to the month and day of the latest load.
WITH years AS (
    SELECT agency_id, year, count(*) AS annual, count(*) FILTER (
        strftime(day, '%m%d') <= (SELECT strftime(max(loaded_at), '%m%d') FROM raw_victims)) AS ytd
    FROM dated_victims GROUP BY agency_id, year
)
SELECT y.*, coalesce(p.ytd, 0) AS prior_ytd, (y.ytd - p.ytd) / nullif(p.ytd, 0) AS ytd_change
FROM years y LEFT JOIN years p ON p.agency_id = y.agency_id AND p.year = y.year - 1

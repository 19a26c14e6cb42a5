-- The annual and year-to-date totals of each sound page.
WITH sound AS (
    SELECT * FROM page_lists JOIN page_checks USING (snapshot_id) WHERE status = 'ok'
), annuals AS (
    SELECT snapshot_id, agency_id, as_of, unnest(years[2:]) AS year, unnest(annual_values) AS annual
    FROM sound
), so_far AS (
    SELECT snapshot_id, agency_id, as_of, unnest(ytd_years) AS year, unnest(ytd_values) AS ytd
    FROM sound
)
SELECT snapshot_id, year::INT AS year, agency_id, as_of, annual, ytd
FROM annuals FULL JOIN so_far USING (snapshot_id, agency_id, as_of, year)

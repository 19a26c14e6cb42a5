-- The last-written total of each agency and date.
SELECT agency_id, as_of, last(total ORDER BY line_no) AS total,
       row_number() OVER (PARTITION BY agency_id ORDER BY as_of) AS position
FROM daily_totals WHERE as_of IS NOT NULL AND total IS NOT NULL
GROUP BY agency_id, as_of

-- Each agency's newest reading, the one before and that of a year earlier.
WITH newest AS (
    SELECT agency_id, as_of, total, lag(as_of) OVER readings AS previous_as_of,
           lag(total) OVER readings AS previous_total
    FROM history_csv_compact
    WINDOW readings AS (PARTITION BY agency_id ORDER BY as_of)
    QUALIFY lead(as_of) OVER readings IS NULL
)
SELECT n.*, (
    SELECT arg_max(h.total, h.as_of) FROM history_csv_compact h
    WHERE h.agency_id = n.agency_id AND year(h.as_of) = year(n.as_of) - 1
      AND strftime(h.as_of, '%m%d') <= strftime(n.as_of, '%m%d')
) AS year_ago_total
FROM newest n

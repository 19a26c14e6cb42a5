-- The readings that are lower than the one before in the same year.
SELECT h.agency_id, h.as_of, h.total, p.as_of AS previous_as_of, p.total AS previous_total
FROM history_csv_compact h
JOIN history_csv_compact p ON p.agency_id = h.agency_id AND p.position = h.position - 1
WHERE h.total < p.total AND year(h.as_of) = year(p.as_of)

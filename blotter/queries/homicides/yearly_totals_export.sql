-- The totals of each agency's last accepted snapshot.
SELECT agency_id, year, annual, ytd FROM page_totals
WHERE snapshot_id IN (SELECT arg_max(snapshot_id, turn) FROM accepted_snapshots GROUP BY agency_id)

-- The history with the last accepted snapshot of each date.
SELECT agency_id, as_of, total, snapshot_id
FROM (
    SELECT * FROM accepted_snapshots
    UNION ALL BY NAME SELECT *, 0 AS turn FROM history_csv_compact
)
QUALIFY turn = max(turn) OVER (PARTITION BY agency_id, as_of)

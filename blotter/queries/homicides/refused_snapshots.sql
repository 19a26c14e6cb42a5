-- The snapshots that are not accepted, with their offer and the reason.
SELECT snapshot_id, agency_id, fetched_at, as_of,
       ytd_values[list_position(ytd_years, list_max(ytd_years))] AS total,
       CASE WHEN status = 'ok' THEN 'falling_total' ELSE status END AS refusal
FROM stats_pages JOIN page_checks USING (snapshot_id, agency_id) JOIN page_lists USING (snapshot_id)
ANTI JOIN accepted_snapshots USING (snapshot_id)

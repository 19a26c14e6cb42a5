-- The latest record of each docket of each incident.
SELECT dc_number, docket_number, case_status, filing_date, case_notes,
       min(fetched_at) OVER docket AS first_seen, max(fetched_at) OVER docket AS last_seen
FROM court_records WHERE dc_number IS NOT NULL AND docket_number IS NOT NULL
WINDOW docket AS (PARTITION BY dc_number, docket_number)
QUALIFY row_number() OVER (
    docket ORDER BY fetched_at DESC, case_status DESC NULLS LAST, filing_date DESC NULLS LAST,
    case_notes DESC NULLS LAST) = 1

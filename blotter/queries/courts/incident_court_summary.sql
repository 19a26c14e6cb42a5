-- Each incident's records, dockets and first filing.
SELECT dc_key, count(fetched_at) AS n_records, count(DISTINCT docket_number) AS n_dockets,
       min(try_strptime(filing_date, '%m/%d/%Y')::DATE)
           FILTER (regexp_full_match(filing_date, '\d\d/\d\d/\d{4}')) AS first_filed,
       (first_filed - first_at::DATE)::INT AS days_to_case
FROM incident_rollup LEFT JOIN court_records ON '20' || dc_number = dc_key
GROUP BY dc_key, first_at

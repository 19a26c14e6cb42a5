-- The court incident numbers without a victim.
SELECT dc_number,
       CASE WHEN regexp_full_match(dc_number, '\d{10}') THEN 'no_victim'
            ELSE 'malformed' END AS reason,
       count(*) AS n_records, max(fetched_at) AS last_fetched
FROM court_records ANTI JOIN victims_clean ON '20' || dc_number = dc_key
WHERE dc_number IS NOT NULL GROUP BY dc_number

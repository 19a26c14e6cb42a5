-- The incidents that can be reached from each other through shared dockets.
WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT DISTINCT '20' || dc_number AS dc_key, nullif(docket_number, '') AS docket
    FROM court_records WHERE regexp_full_match(dc_number, '\d{10}')
), reached AS (
    SELECT DISTINCT dc_key AS start, dc_key FROM mentions
    UNION
    SELECT start, b.dc_key
    FROM reached JOIN mentions a USING (dc_key) JOIN mentions b ON a.docket = b.docket
)
SELECT dc_key, min(start) AS group_key, count(*) AS group_size FROM reached GROUP BY dc_key

-- The first fault of each page, if any.
SELECT snapshot_id, agency_id,
       CASE WHEN years IS NULL OR ytd_years IS NULL OR annual_years IS NULL OR as_of IS NULL
                 OR annual_values IS NULL OR ytd_values IS NULL THEN 'unreadable'
            WHEN year(fetched_at) != list_max(annual_years) + 1 THEN 'rollover'
            WHEN len(annual_values) != len(years) - 1 THEN 'annual_mismatch'
            WHEN len(ytd_values) != len(ytd_years) OR list_unique(ytd_years) != len(ytd_years)
            THEN 'ytd_mismatch'
            ELSE 'ok' END AS status
FROM stats_pages JOIN page_lists USING (snapshot_id)

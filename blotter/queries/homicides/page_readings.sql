-- What each page shows, with its lists joined by commas.
SELECT snapshot_id, array_to_string(years, ',') AS years,
       array_to_string(ytd_years, ',') AS ytd_years,
       array_to_string(annual_years, ',') AS annual_years, as_of,
       array_to_string(annual_values, ',') AS annual_values,
       array_to_string(ytd_values, ',') AS ytd_values
FROM page_lists

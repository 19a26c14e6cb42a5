-- The years, as-of time and totals of each page, as lists.
WITH cells AS (
    SELECT *, (row_no, cell_no) AS place,
           trim(cell_text, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS bare,
           CASE WHEN regexp_full_match(bare, '\d+') THEN TRY_CAST(bare AS BIGINT) END AS number,
           section = 'thead' AND tag = 'th' AND cell_text LIKE '2%' AS is_year,
           section = 'tbody' AND tag = 'td' AS is_value
    FROM html_table_cells
), gathered AS (
    SELECT snapshot_id,
           list(DISTINCT number ORDER BY number DESC) FILTER (is_year) AS years,
           list(number ORDER BY place) FILTER (is_year AND table_no = 0) AS ytd_years,
           list(number ORDER BY place) FILTER (is_year AND table_no = 1) AS annual_years,
           list(number ORDER BY place) FILTER (is_value AND table_no = 1 AND cell_text != '')
               AS annual_values,
           list({'filled': cell_text != '', 'number': number} ORDER BY place DESC)
               FILTER (is_value AND table_no = 0) AS last_cells,
           first(bare ORDER BY place) FILTER (table_no = 0 AND section = 'tbody' AND tag = 'th')
               AS label
    FROM cells GROUP BY snapshot_id
), lists AS (
    SELECT snapshot_id, label, years, ytd_years, annual_years, annual_values,
           CASE WHEN json_valid(api_json) THEN api_json END AS answer,
           CASE WHEN json_type(answer, '$.total') LIKE '%BIGINT'
                     AND len(ytd_years) = list_count(ytd_years)
                THEN list_concat([(answer ->> '$.total')::BIGINT], [
                    c.number FOR c IN list_reverse(last_cells[:len(ytd_years) - 1]) IF c.filled])
           END AS ytd_values
    FROM stats_pages LEFT JOIN gathered USING (snapshot_id)
), complete AS (
    SELECT snapshot_id, label,
           CASE WHEN len(COLUMNS('years|values')) = list_count(COLUMNS('years|values'))
                THEN COLUMNS('years|values') END
    FROM lists
)
SELECT *, try_strptime(label || ' ' || years[1] || ' 11:59', '%B %d %Y %H:%M') AS as_of
FROM complete

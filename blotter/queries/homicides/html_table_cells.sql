-- The cells of each page's tables, with the entities that a browser writes decoded.
WITH pages AS (
    SELECT snapshot_id, regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g'),
        '(?s)<table[ >].*?</table>') AS found
    FROM stats_pages
), page_tables AS (
    SELECT snapshot_id, (generate_subscripts(found, 1) - 1)::INT AS table_no,
           unnest(found) AS markup
    FROM pages
), sections AS (
    SELECT snapshot_id, table_no, flatten([
        [{'section': part[2:6], 'cells': regexp_extract_all(tr, '(?s)<t[hd][ >].*?</t[hd]>')}
         FOR tr IN regexp_extract_all(part, '(?s)<tr[ >].*?</tr>')]
        FOR part IN regexp_extract_all(markup, '(?s)<t(?:head|body|foot).*?</t(?:head|body|foot)>')
    ]) AS found
    FROM page_tables
), table_rows AS (
    SELECT snapshot_id, table_no, (generate_subscripts(found, 1) - 1)::INT AS row_no,
           unnest(found) AS tr
    FROM sections
), cells AS (
    SELECT snapshot_id, table_no, row_no, (generate_subscripts(tr.cells, 1) - 1)::INT AS cell_no,
           tr.section, unnest(tr.cells) AS cell
    FROM table_rows
)
SELECT * EXCLUDE (cell), cell[2:3] AS tag,
       regexp_replace(cell, '<[^>]*>', '', 'g').replace('&nbsp;', chr(160)).replace('&lt;', '<')
           .replace('&gt;', '>').replace('&amp;', '&') AS cell_text
FROM cells

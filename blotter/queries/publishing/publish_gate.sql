-- The four checks on a download.
WITH sizes AS (
    SELECT count(*) AS today, count(*) - count(dc_key) AS null_keys,
           (SELECT count(*) FROM geojson_scan) AS earlier,
           (SELECT count(*) FROM victim_areas) AS labelled
    FROM raw_victims
), checks AS (
    SELECT unnest(['null_keys', 'row_growth', 'row_loss', 'row_conservation']) AS check_name,
           unnest([null_keys, today - earlier, earlier - today, abs(labelled - today)]) AS observed,
           unnest([0, 100, 10, 0])::BIGINT AS allowed
    FROM sizes
)
SELECT *, observed <= allowed AS passed FROM checks

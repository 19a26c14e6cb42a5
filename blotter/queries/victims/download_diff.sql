-- The victims whose raw values differ between the two downloads.
WITH entries AS (
    SELECT origin, cartodb_id,
           [agency_id::VARCHAR, dc_key, date_, time_, race, latino::VARCHAR, sex, age,
            fatal::VARCHAR, x::VARCHAR, y::VARCHAR] AS raw
    FROM raw_downloads
    QUALIFY row_number() OVER (PARTITION BY origin, cartodb_id ORDER BY page_id, feature_no) = 1
), paired AS (
    SELECT cartodb_id, any_value(raw) FILTER (origin = 'prior') AS was,
           any_value(raw) FILTER (origin = 'current') AS now
    FROM entries GROUP BY cartodb_id
)
SELECT cartodb_id,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN array_to_string(list_filter(
           ['agency_id', 'dc_key', 'date_', 'time_', 'race', 'latino',
            'sex', 'age', 'fatal', 'x', 'y'],
           lambda name, i: was[i] IS DISTINCT FROM now[i]), ',') END AS changed_fields
FROM paired WHERE was IS DISTINCT FROM now

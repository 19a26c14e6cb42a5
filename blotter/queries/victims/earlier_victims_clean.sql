-- The cleaned fields of each feature of the earlier download.
SELECT page_id, feature_no, cartodb_id,
       CASE WHEN abs(TRY_CAST(dc_key AS DOUBLE)) < 1e15
            THEN trunc(TRY_CAST(dc_key AS DOUBLE))::BIGINT::VARCHAR END AS dc_key,
       try_strptime(date_[1:10] || ' ' || coalesce(nullif(time_, '<Null>'), '00:00:00'),
                    '%Y-%m-%d %H:%M:%S') AS incident_at,
       strftime(incident_at, '%Y/%m/%d %H:%M:%S') AS date,
       CASE WHEN latino = 1 THEN 'H' WHEN race IN ('B', 'H', 'W', 'A') THEN race
            ELSE 'Other/Unknown' END AS race,
       sex,
       CASE WHEN isfinite(TRY_CAST(age AS DOUBLE)) THEN TRY_CAST(age AS DOUBLE) END AS age,
       coalesce(fatal = 1, false) AS fatal
FROM geojson_scan

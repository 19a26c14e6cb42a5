-- The cleaned fields of each victim.
WITH parsed AS (
    SELECT cartodb_id, sex, coalesce(fatal = 1, false) AS fatal,
           CASE WHEN regexp_full_match(trim(dc_key, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN trunc(TRY_CAST(dc_key AS DOUBLE)) END AS number,
           CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(age AS DOUBLE))
                THEN TRY_CAST(age AS DOUBLE) END AS age,
           CASE WHEN latino = 1 THEN 'H' WHEN race IN ('B', 'H', 'W', 'A') THEN race
                ELSE 'Other/Unknown' END AS race,
           date_[1:10] || ' ' || coalesce(nullif(time_, '<Null>'), '00:00:00') AS stamp,
           CASE WHEN strftime(TRY_CAST(stamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = stamp
                THEN TRY_CAST(stamp AS TIMESTAMP) END AS incident_at
    FROM raw_victims
)
SELECT cartodb_id,
       CASE WHEN abs(number) < 1e15 THEN number::BIGINT::VARCHAR END AS dc_key,
       incident_at, strftime(incident_at, '%Y/%m/%d %H:%M:%S') AS date, race, sex, age,
       CASE WHEN age <= 17 THEN 'Younger than 18' WHEN age <= 30 THEN '18 to 30'
            WHEN age <= 45 THEN '31 to 45' WHEN age > 45 THEN 'Older than 45'
            ELSE 'Unknown' END AS age_group,
       fatal
FROM parsed

-- Today's victims, and the withdrawn ones with their earlier values.
SELECT cartodb_id, dc_key, date, race, sex, age, fatal,
       CASE WHEN change = 'changed' THEN 2 ELSE 1 END AS revision, false AS withdrawn
FROM victims_clean LEFT JOIN download_diff USING (cartodb_id)
UNION ALL
SELECT cartodb_id, dc_key, date, race, sex, age, fatal, 2, true
FROM earlier_victims_clean ANTI JOIN raw_victims USING (cartodb_id)
WHERE cartodb_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cartodb_id ORDER BY page_id, feature_no) = 1

-- The dated victims in the order of the yearly files.
SELECT cartodb_id, year, (dense_rank() OVER (ORDER BY year DESC))::INT AS year_position,
       row_number() OVER (PARTITION BY year ORDER BY incident_at DESC, cartodb_id) AS position,
       v.dc_key, date, v.age,
       CASE WHEN abs(geom.x) <= 180 AND abs(geom.y) < 90 THEN geom.x END AS lon,
       CASE WHEN lon IS NOT NULL THEN geom.y END AS lat
FROM dated_victims v JOIN raw_victims USING (cartodb_id)

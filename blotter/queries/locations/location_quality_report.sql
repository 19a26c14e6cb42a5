-- What became of each agency's locations.
SELECT agency_id, count(*) AS n_victims, count(*) FILTER (x_ft IS NULL) AS n_unusable,
       count(x_ft) FILTER (NOT inside) AS n_outside,
       count(*) FILTER (source = 'fallback') AS n_backfilled,
       count(b.lon) - count(a.lon) AS n_cleared, count(a.lon) AS n_located,
       count(segment_id) AS n_on_street
FROM raw_victims
JOIN victim_points_feet USING (cartodb_id)
JOIN city_limits_mask USING (cartodb_id)
JOIN location_backfill b USING (cartodb_id)
JOIN victim_areas a USING (cartodb_id)
JOIN victim_streets USING (cartodb_id)
GROUP BY agency_id

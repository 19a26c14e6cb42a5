-- The cleaned victims inside the city, with their points in degrees and in feet.
SELECT * FROM victims_clean JOIN city_limits_mask USING (cartodb_id)
JOIN planar_points USING (lon, lat)

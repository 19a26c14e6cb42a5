-- Each victim inside the city with each block less than 200 feet away.
SELECT cartodb_id, segment_id, round(distance, 3) AS distance_ft
FROM city_limits_mask JOIN block_distances USING (lon, lat) WHERE distance < 200

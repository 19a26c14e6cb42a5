-- The raw points whose nearest block is 200 feet away or more.
SELECT cartodb_id, segment_id, round(distance, 3) AS distance_ft
FROM raw_victims JOIN block_distances ON lon = geom.x AND lat = geom.y
WHERE is_nearest AND distance >= 200

-- The nearest block of each located victim.
SELECT cartodb_id, segment_id, street_name, block_number, length_ft,
       round(distance, 3) AS distance_ft
FROM victim_areas JOIN block_distances USING (lon, lat) JOIN street_blocks USING (segment_id)
WHERE is_nearest

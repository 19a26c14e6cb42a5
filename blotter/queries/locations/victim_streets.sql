-- Each victim's nearest block, unless that is a long one.
SELECT cartodb_id, segment_id::VARCHAR AS segment_id, street_name, block_number
FROM raw_victims LEFT JOIN (SELECT * FROM nearest_block WHERE length_ft < 5200) USING (cartodb_id)

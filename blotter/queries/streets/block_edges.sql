-- The straight pieces of each block's longest run.
SELECT segment_id, e.*
FROM street_blocks JOIN run_lines USING (street_name, block_number)
JOIN network_edges e ON e.objectid = network_id
WHERE run_no = 1

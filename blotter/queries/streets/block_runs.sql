-- The runs of each block.
SELECT street_name, block_number, run_no, count(*)::INT AS n_lines, min_seg_id, run_ft
FROM run_lines GROUP BY ALL

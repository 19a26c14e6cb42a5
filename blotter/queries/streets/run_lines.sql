-- Each line of each block with its run, and that run's rank in the block.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT d.*, geom, feet, row_number() OVER (ORDER BY network_id, centerline_id) AS line
    FROM street_directory d
    JOIN street_network n ON n.objectid = network_id
    JOIN (SELECT objectid, sum(feet) AS feet FROM network_edges GROUP BY objectid) USING (objectid)
    WHERE street_name IS NOT NULL AND block_number IS NOT NULL AND feet > 0
), joints AS MATERIALIZED (
    SELECT unnest(list(line ORDER BY line)) AS line, unnest(list(line ORDER BY line DESC)) AS other
    FROM (SELECT *, unnest([geom[1], geom[-1]]) AS tip FROM lines)
    GROUP BY street_name, block_number, tip HAVING count(*) = 2
), reached AS (
    SELECT line AS start, line FROM lines
    UNION SELECT start, other FROM reached JOIN joints USING (line)
), members AS (
    SELECT *, sum(feet) OVER whole AS run_ft, min(seg_id) OVER whole AS min_seg_id,
           min(network_id) OVER whole AS min_network_id
    FROM lines JOIN (SELECT line, min(start) AS run FROM reached GROUP BY line) USING (line)
    WINDOW whole AS (PARTITION BY run)
)
SELECT *, dense_rank() OVER (
    PARTITION BY street_name, block_number
    ORDER BY round(run_ft, 6) DESC, min_seg_id, min_network_id, run)::INT AS run_no
FROM members

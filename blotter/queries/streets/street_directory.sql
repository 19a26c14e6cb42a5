-- Each network segment with each of its centerlines.
SELECT n.objectid AS network_id, c.objectid AS centerline_id, n.seg_id, stname AS street_name,
       (floor(l_f_add / 100) * 100)::BIGINT AS block_number, length_ft,
       coalesce(len(n.geom), 0)::INT AS n_vertices
FROM street_network n LEFT JOIN street_centerlines c ON n.seg_id = c.seg_id

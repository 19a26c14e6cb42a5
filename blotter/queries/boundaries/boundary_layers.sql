-- Each boundary feature's label, and its size and bounds in feet.
WITH rings AS (
    SELECT feature_id, layer, polygon_no, ring_no, count(*) + 1 AS vertices,
           abs(sum((x2 - x1) * (y1 + y2))) / 2 AS size,
           min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y
    FROM area_edges GROUP BY ALL
)
SELECT feature_id, layer,
       CASE WHEN layer IN ('neighborhood', 'school_name') THEN raw_label
            WHEN abs(TRY_CAST(raw_label AS DOUBLE)) < 1e15
            THEN trunc(TRY_CAST(raw_label AS DOUBLE))::BIGINT::VARCHAR END AS label,
       coalesce(sum(vertices), 0)::INT AS n_vertices,
       sum(CASE WHEN ring_no = 1 THEN size ELSE -size END) AS area_sqft,
       min(min_x) AS min_x, min(min_y) AS min_y, max(max_x) AS max_x, max(max_y) AS max_y
FROM boundaries LEFT JOIN rings USING (feature_id, layer)
GROUP BY feature_id, layer, raw_label

-- The quartic kernel density at the centres of 200-foot cells.
SELECT cell_x, cell_y, sum(greatest(
    1 - ((200 * cell_x + 100 - x) ^ 2 + (200 * cell_y + 100 - y) ^ 2) / 600 ^ 2, 0) ^ 2
) AS intensity
FROM (
    SELECT *, floor(y / 200)::BIGINT + unnest(range(-4, 5)) AS cell_y
    FROM (SELECT x, y, floor(x / 200)::BIGINT + unnest(range(-4, 5)) AS cell_x FROM victims_in_city)
)
GROUP BY ALL HAVING intensity >= 0.01

-- The blocks that hold half of each year's victims, and the Gini index from sorted counts.
WITH ranked AS (
    SELECT year, n_victims AS n, row_number() OVER worst_first AS place,
           sum(n_victims) OVER worst_first - n_victims AS ahead,
           sum(n_victims) OVER (PARTITION BY year) AS total,
           (SELECT count(*) FROM street_blocks WHERE length_ft < 5200) AS population
    FROM block_hot_spots
    WINDOW worst_first AS (PARTITION BY year ORDER BY n_victims DESC, segment_id)
)
SELECT year, total::BIGINT AS n_victims, count(*) AS blocks_hit,
       count(*) FILTER (2 * ahead < total) AS blocks_for_half,
       sum(n * (population + 1 - 2 * place)) / (population * total) AS gini
FROM ranked GROUP BY year, total, population

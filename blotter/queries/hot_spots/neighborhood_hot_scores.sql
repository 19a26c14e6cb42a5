-- The Getis-Ord Gi* score of each neighborhood's zone.
WITH features AS (
    SELECT feature_id, raw_label AS neighborhood FROM boundaries
    WHERE layer = 'neighborhood' AND raw_label IS NOT NULL
), counts AS (
    SELECT neighborhood, count(cartodb_id) AS n_victims, count(*) OVER () AS n,
           avg(count(cartodb_id)) OVER () AS m, stddev_pop(count(cartodb_id)) OVER () AS s
    FROM (SELECT DISTINCT neighborhood FROM features) LEFT JOIN victim_areas USING (neighborhood)
    GROUP BY neighborhood
), borders AS (
    SELECT a.neighborhood AS one, b.neighborhood AS other
    FROM area_adjacency
    JOIN features a ON a.feature_id = feature_a JOIN features b ON b.feature_id = feature_b
), zones AS (
    SELECT one AS neighborhood, count(*)::INT AS zone_size, sum(n_victims)::BIGINT AS zone_victims
    FROM (
        SELECT one, other FROM borders UNION SELECT other, one FROM borders
        UNION SELECT neighborhood, neighborhood FROM counts
    ) JOIN counts ON counts.neighborhood = other
    GROUP BY one
)
SELECT neighborhood, n_victims, zone_size, zone_victims,
       CASE WHEN s > 0 AND zone_size < n THEN
           (zone_victims - zone_size * m) / (s * sqrt(zone_size * (n - zone_size) / (n - 1)))
       END AS z_score
FROM counts JOIN zones USING (neighborhood)

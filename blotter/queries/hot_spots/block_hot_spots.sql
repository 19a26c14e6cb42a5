-- The blocks of each year, ranked by victims.
SELECT year, segment_id, street_name, block_number, count(*) AS n_victims,
       count(*) FILTER (fatal) AS n_fatal, count(DISTINCT dc_key) AS n_incidents,
       rank() OVER (PARTITION BY year ORDER BY count(*) DESC) AS year_rank
FROM dated_victims JOIN victim_streets USING (cartodb_id) WHERE segment_id IS NOT NULL
GROUP BY year, segment_id, street_name, block_number

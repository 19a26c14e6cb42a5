-- Each neighborhood's months, with the victims of the last two twelve-month spans.
WITH victims AS (
    SELECT neighborhood, date_trunc('month', day) AS shot_in
    FROM dated_victims JOIN victim_areas USING (cartodb_id) WHERE neighborhood IS NOT NULL
), calendar AS (
    SELECT neighborhood,
           unnest(generate_series(min(shot_in), max(shot_in), INTERVAL 1 MONTH))::DATE AS month
    FROM victims GROUP BY neighborhood
)
SELECT neighborhood, month, count(*) FILTER (shot_in = month) AS n_victims,
       count(*) FILTER (date_diff('month', shot_in, month) BETWEEN 0 AND 11) AS trailing_12,
       count(*) FILTER (date_diff('month', shot_in, month) BETWEEN 12 AND 23) AS previous_12
FROM calendar JOIN victims USING (neighborhood) GROUP BY ALL

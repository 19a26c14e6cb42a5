-- The running totals of each year, day by day.
WITH calendar AS (
    SELECT unnest(generate_series(make_date(year, 1, 1), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated_victims GROUP BY year
)
SELECT day, count(cartodb_id) AS n_victims,
       (sum(count(cartodb_id)) OVER so_far)::BIGINT AS cumulative_victims,
       (sum(count(*) FILTER (fatal)) OVER so_far)::BIGINT AS cumulative_fatal
FROM calendar LEFT JOIN dated_victims USING (day) GROUP BY day
WINDOW so_far AS (PARTITION BY year(day) ORDER BY day)

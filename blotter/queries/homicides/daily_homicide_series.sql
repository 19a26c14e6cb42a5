-- Each agency's total and increase on every day of its history.
WITH readings AS (
    SELECT agency_id, as_of::DATE AS day, arg_max(total, as_of) AS reading
    FROM history_csv_compact GROUP BY ALL
), calendar AS (
    SELECT agency_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM readings GROUP BY agency_id
), filled AS (
    SELECT agency_id, day, reading IS NOT NULL AS observed,
           coalesce(last_value(reading IGNORE NULLS)
                    OVER (PARTITION BY agency_id, year(day) ORDER BY day), 0) AS total
    FROM calendar LEFT JOIN readings USING (agency_id, day)
)
SELECT *, total - lag(total, 1, 0) OVER (PARTITION BY agency_id, year(day) ORDER BY day) AS increase
FROM filled

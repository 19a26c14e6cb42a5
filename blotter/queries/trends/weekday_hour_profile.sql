-- Each agency's victims in each of the week's 168 hours.
WITH victims AS (
    SELECT agency_id, isodow(incident_at) AS weekday, hour(incident_at) AS hour, fatal
    FROM dated_victims WHERE time_ != '<Null>'
), slots AS (
    SELECT agency_id, total, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour
    FROM (SELECT agency_id, count(*) AS total, unnest(range(168)) AS slot FROM victims GROUP BY 1)
)
SELECT agency_id, s.weekday, s.hour, count(fatal) AS n_victims, count(*) FILTER (fatal) AS n_fatal,
       n_victims / total AS share
FROM slots s LEFT JOIN victims USING (agency_id, weekday, hour)
GROUP BY agency_id, s.weekday, s.hour, total

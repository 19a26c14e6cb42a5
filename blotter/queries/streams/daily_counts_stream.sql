-- Victims, deaths and late reports per agency and day.
SELECT agency_id, day, count(*) AS n_victims, count(*) FILTER (fatal) AS n_fatal,
       count(*) FILTER (loaded_at > incident_at + INTERVAL 168 HOUR) AS n_late
FROM dated_victims GROUP BY ALL

-- The spells of two or more incidents on a block, with no gap of more than a week.
WITH events AS (
    SELECT segment_id, incident_at, dc_key,
           incident_at > lag(incident_at) OVER (PARTITION BY segment_id ORDER BY incident_at)
                         + INTERVAL 168 HOUR AS after_gap
    FROM dated_victims JOIN victim_streets USING (cartodb_id) WHERE segment_id IS NOT NULL
), spells AS (
    SELECT *,
           count(*) FILTER (after_gap) OVER (PARTITION BY segment_id ORDER BY incident_at) AS spell
    FROM events
)
SELECT segment_id, min(incident_at) AS start_at, max(incident_at) AS end_at, count(*) AS n_victims,
       count(DISTINCT dc_key) AS n_incidents
FROM spells GROUP BY segment_id, spell HAVING n_incidents >= 2

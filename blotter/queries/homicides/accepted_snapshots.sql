-- The sound snapshots that are accepted when each agency's are applied one after another.
WITH RECURSIVE offers AS MATERIALIZED (
    SELECT agency_id, snapshot_id, as_of, arg_max(ytd, year) AS total,
           row_number() OVER (PARTITION BY agency_id ORDER BY fetched_at, snapshot_id) AS turn
    FROM page_totals JOIN stats_pages USING (snapshot_id, agency_id)
    WHERE ytd IS NOT NULL GROUP BY agency_id, snapshot_id, as_of, fetched_at
), states AS (
    SELECT agency_id, 0::BIGINT AS turn, false AS accepted,
           coalesce(list({'as_of': as_of, 'total': total}) FILTER (as_of IS NOT NULL), []) AS stored
    FROM (SELECT DISTINCT agency_id FROM offers) LEFT JOIN history_csv_compact USING (agency_id)
    GROUP BY agency_id
    UNION ALL
    SELECT agency_id, turn, accepted,
           CASE WHEN accepted THEN list_append(rest, {'as_of': as_of, 'total': total})
                ELSE stored END
    FROM (
        SELECT *, list_max(rest) AS rival,
               NOT coalesce(year(rival['as_of']) = year(as_of) AND rival['total'] > total, false)
                   AS accepted
        FROM (
            SELECT o.*, stored, [r FOR r IN stored IF r.as_of != o.as_of] AS rest
            FROM states s JOIN offers o ON o.agency_id = s.agency_id AND o.turn = s.turn + 1
        )
    )
)
SELECT offers.* FROM offers JOIN states USING (agency_id, turn) WHERE accepted

-- uses: stored_edges, fetched_edges
WITH sightings AS (
    SELECT *, true AS is_stored FROM stored_edges WHERE is_last
    UNION ALL BY NAME
    SELECT *, false AS is_stored, run_started_at AS first_seen_at, run_started_at AS last_seen_at
    FROM fetched_edges WHERE is_successful AND run_mode = 'incremental'
)
SELECT from_type, from_id, to_type, to_id, category, type_id, edge_label,
       first_value(first_seen_at) OVER (edge ORDER BY is_stored DESC, arrival) AS first_seen_at, last_seen_at,
       deleted_at
FROM sightings
WINDOW edge AS (PARTITION BY from_type, from_id, to_type, to_id, category, type_id)
QUALIFY row_number() OVER (edge ORDER BY is_stored, arrival DESC) = 1

-- uses: complete_inventories, stored_edges, fetched_edges
WITH assessed AS (
    SELECT s.*, i.run_started_at,
           CASE WHEN deleted_at IS NOT NULL THEN 'already_deleted'
                WHEN i.resource_name IS NULL THEN 'uncertain'
                WHEN EXISTS (
                    SELECT 1 FROM fetched_edges f
                    WHERE f.run_mode = 'reconciliation' AND f.run_started_at = i.run_started_at
                      AND f.from_type = s.from_type AND f.from_id = s.from_id AND f.to_type = s.to_type
                      AND f.to_id = s.to_id AND f.category IS NOT DISTINCT FROM s.category AND f.type_id = s.type_id
                ) THEN 'present'
                ELSE 'missing' END AS outcome
    FROM stored_edges s LEFT JOIN complete_inventories i ON i.resource_name = s.from_type || '__' || s.to_type
    WHERE is_last
)
SELECT from_type, from_id, to_type, to_id, category, type_id, outcome,
       CASE outcome WHEN 'missing' THEN run_started_at ELSE deleted_at END AS deleted_at
FROM assessed

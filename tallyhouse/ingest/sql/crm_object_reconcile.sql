-- uses: complete_inventories, page_records
WITH assessed AS (
    SELECT m.*, i.run_started_at,
           CASE WHEN deleted_at IS NOT NULL THEN 'already_deleted'
                WHEN i.resource_name IS NULL THEN 'uncertain'
                WHEN EXISTS (
                    SELECT 1 FROM page_records r
                    WHERE r.source_system = 'crm' AND r.run_mode = 'reconciliation'
                        AND r.resource_name = i.resource_name
                      AND r.run_started_at = i.run_started_at AND (r.record ->> 'id') = m.object_id
                ) THEN 'present'
                ELSE 'missing' END AS outcome
    FROM crm_mirror m LEFT JOIN complete_inventories i ON i.resource_name = m.object_type
)
SELECT object_type, object_id, outcome,
       CASE outcome WHEN 'missing' THEN run_started_at ELSE deleted_at END AS deleted_at,
       CASE outcome WHEN 'missing' THEN 'reconciliation_missing' ELSE deletion_source END AS deletion_source
FROM assessed

-- uses: crm_records
WITH versions AS (
    SELECT object_type, object_id, updated_at, archived, properties_json, NULL AS request_id, deleted_at, 0 AS arrival
    FROM crm_mirror
    UNION ALL
    SELECT object_type, object_id, updated_at, archived, properties_json, request_id,
           CASE WHEN archived THEN coalesce(archived_at, run_started_at) END, arrival
    FROM crm_records
)
SELECT object_type, object_id, updated_at, archived, try_cast(properties_json AS JSON) ->> 'amount' AS amount_text,
       request_id, deleted_at
FROM versions
QUALIFY row_number() OVER (PARTITION BY object_type, object_id ORDER BY updated_at DESC NULLS LAST, arrival DESC) = 1

-- uses: crm_records, crm_extract_log
WITH fetched AS (
    SELECT r.* REPLACE (logged.properties_json AS properties_json),
           min(run_started_at) OVER (PARTITION BY r.object_type, r.object_id) AS first_clock
    FROM crm_records r JOIN crm_extract_log logged USING (request_id, record_position)
    QUALIFY row_number() OVER (
        PARTITION BY r.object_type, r.object_id ORDER BY fetch_no DESC, r.updated_at DESC NULLS LAST, arrival DESC) = 1
), merged AS (
    SELECT object_type, object_id, f.created_at, f.updated_at, f.archived, f.properties_json,
           CASE WHEN m.object_id IS NULL THEN first_clock ELSE m.first_seen_at END AS first_seen_at,
           run_started_at AS last_seen_at,
           CASE WHEN f.archived THEN coalesce(f.archived_at, run_started_at) END AS deleted_at,
           CASE WHEN f.archived THEN 'crm_archived' END AS deletion_source
    FROM fetched f LEFT JOIN crm_mirror m USING (object_type, object_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (edges) FROM crm_mirror ANTI JOIN fetched USING (object_type, object_id)
)
SELECT object_type, object_id, created_at, updated_at, archived, properties_json,
       try_cast(properties_json AS JSON) ->> 'amount' AS amount_text,
       first_seen_at, last_seen_at, deleted_at, deletion_source
FROM merged

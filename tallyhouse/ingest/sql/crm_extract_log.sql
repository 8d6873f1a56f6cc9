-- uses: crm_records
SELECT request_id, record_position, run_id, attempt, object_type, object_id, created_at, updated_at, archived,
       archived_at, properties_json, len(json_keys(properties_json))::INTEGER AS property_count
FROM crm_records
WHERE is_successful

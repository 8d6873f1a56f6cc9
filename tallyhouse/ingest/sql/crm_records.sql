-- uses: page_records
-- The identified object records on good incremental CRM pages.
WITH timed AS (
    SELECT *,
           coalesce(record_id, nullif(record ->> 'objectTypeId', ''), nullif(record ->> 'name', ''),
                    nullif(record ->> 'label', '')) AS object_id,
           [
               CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN epoch_ms(try_cast(v AS BIGINT)) AT TIME ZONE 'UTC'
                    WHEN regexp_matches(v ->> '$', '^\d{4}-.*:.*(Z|[+-]\d\d:\d\d)$')
                        THEN try_cast(v ->> '$' AS TIMESTAMPTZ)
                    WHEN regexp_matches(v ->> '$', '^\d{4}-') THEN try_cast(v ->> '$' AS TIMESTAMP) AT TIME ZONE 'UTC'
               END
               FOR v IN json_extract(record, ['$.createdAt', '$.properties.createdate', '$.updatedAt',
                                              '$.properties.lastmodifieddate', '$.archivedAt'])
           ] AS times
    FROM page_records
    WHERE source_system = 'crm' AND run_mode = 'incremental' AND NOT contains(resource_name, '__')
)
SELECT *, resource_name AS object_type,
       CASE WHEN nullif(record ->> 'createdAt', '') IS NULL THEN times[2] ELSE times[1] END AS created_at,
       coalesce(times[3], times[4]) AS updated_at,
       coalesce(json_extract(record, '$.archived')::VARCHAR = 'true', false) AS archived,
       times[5] AS archived_at, coalesce(record ->> 'properties', '{}') AS properties_json
FROM timed
WHERE object_id IS NOT NULL

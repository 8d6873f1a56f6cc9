-- uses: load_watermarks
WITH reached AS (
    SELECT resource_name AS object_type, max(watermark_after) AS watermark_at
    FROM load_watermarks WHERE source_system = 'crm' GROUP BY ALL
)
SELECT object_type, object_id, updated_at, watermark_at,
       greatest(watermark_at - to_hours(24 * 14), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS window_start
FROM crm_mirror LEFT JOIN reached USING (object_type)
WHERE updated_at BETWEEN window_start AND TIMESTAMPTZ '2026-07-06 05:30:00+00'

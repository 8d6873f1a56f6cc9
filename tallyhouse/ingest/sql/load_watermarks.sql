-- uses: landed_pages
WITH windows AS (
    SELECT DISTINCT source_system, resource_name, run_id, attempt, run_started_at AS window_end,
           CASE source_system WHEN 'crm' THEN is_successful
                ELSE bool_and(is_good) OVER (PARTITION BY source_system, run_id, attempt) END AS is_committed
    FROM landed_pages
    QUALIFY run_mode = 'incremental' AND source_system || ':' || resource_name IN (
        'bank:transactions', 'crm:contacts', 'crm:deals', 'crm:line_items', 'crm:licences', 'crm:commissions')
), marked AS (
    SELECT *, (SELECT max(e.window_end) FROM windows e
               WHERE e.source_system = w.source_system AND e.resource_name = w.resource_name
                 AND e.is_committed AND e.window_end < w.window_end) AS watermark_before
    FROM windows w
)
SELECT *,
       greatest(watermark_before - to_hours(24 * CASE source_system WHEN 'crm' THEN 14 ELSE 31 END),
                TIMESTAMPTZ '2026-01-01 00:00:00+00') AS window_start,
       CASE WHEN is_committed THEN window_end ELSE watermark_before END AS watermark_after
FROM marked

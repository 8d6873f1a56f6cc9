-- uses: landed_pages
WITH seen(origin, feed, seen_at) AS (
    SELECT 'mirror', object_type, last_seen_at FROM crm_mirror
    UNION ALL
    SELECT 'api', source_system || ':' || resource_name, CASE WHEN is_good THEN requested_at END FROM landed_pages
    UNION ALL
    SELECT 'dump', 'erp', dumped_at FROM erp_dump
)
SELECT origin, feed, max(seen_at) AS newest_at,
       (epoch_us(TIMESTAMPTZ '2026-07-05 18:00:00+00') - epoch_us(newest_at)) / 3.6e9 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 72 THEN 'error' WHEN age_hours > 36 THEN 'warn' ELSE 'pass' END
           AS grade
FROM seen
GROUP BY origin, feed

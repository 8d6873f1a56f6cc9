-- uses: landed_pages
SELECT resource_name, run_started_at
FROM landed_pages
WHERE source_system = 'crm' AND run_mode = 'reconciliation'
GROUP BY resource_name, run_started_at
QUALIFY run_started_at = max(run_started_at) OVER (PARTITION BY resource_name) AND bool_and(is_good)

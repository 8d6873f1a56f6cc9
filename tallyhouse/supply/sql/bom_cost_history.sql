-- uses: dated_bom_costs
SELECT * EXCLUDE (is_backfill, root_role, average_cost), snapshot_week = max(snapshot_week) OVER () AS is_current
FROM dated_bom_costs
WHERE is_backfill

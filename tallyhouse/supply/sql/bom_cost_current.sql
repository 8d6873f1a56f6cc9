-- uses: dated_bom_costs
SELECT * EXCLUDE (is_backfill)
FROM dated_bom_costs
WHERE is_backfill
QUALIFY snapshot_week = max(snapshot_week) OVER ()

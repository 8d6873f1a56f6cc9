-- uses: dated_bom_costs
SELECT * EXCLUDE (is_backfill) FROM dated_bom_costs WHERE NOT is_backfill

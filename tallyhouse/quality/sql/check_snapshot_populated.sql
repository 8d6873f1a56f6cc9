-- uses: clear_to_build_snapshot, bom_cost_history
WITH counted(report_name, column_name, snapshot_date, row_count, populated_count) AS (
    SELECT 'clear_to_build_snapshot', unnest(['take_rate', 'status']), max(snapshot_date), count(*),
           unnest([count(take_rate), count(nullif(status, 'Take Rate is Missing'))])
    FROM clear_to_build_snapshot
    UNION ALL
    SELECT 'bom_cost_history', unnest(['average_line_cost', 'vendor_line_cost']), max(snapshot_week), count(*),
           unnest([count(average_line_cost), count(vendor_line_cost)])
    FROM bom_cost_history WHERE is_current
)
SELECT *, row_count > 0 AND populated_count = 0 AS is_failed FROM counted

-- uses: clear_to_build_snapshot, purchase_line_status
WITH needed AS MATERIALIZED (
    SELECT * FROM clear_to_build_snapshot WHERE weekly_need > 0
), purchases AS MATERIALIZED (
    SELECT product_id, (planned_at AT TIME ZONE 'Europe/Zurich')::DATE AS due, qty_remaining
    FROM purchase_line_status WHERE is_open
), weeks AS MATERIALIZED (
    SELECT *, snapshot_date + 7 * week_no::INTEGER AS week_start FROM needed, range(6) horizon(week_no)
)
SELECT product_id, product_code, week_start, weekly_need,
       coalesce(sum(qty_remaining) FILTER (due BETWEEN week_start AND week_start + 6), 0) AS arriving_qty,
       coalesce(sum(qty_remaining) FILTER (due IS NULL OR due < snapshot_date), 0) AS unscheduled_qty,
       on_hand + coalesce(sum(qty_remaining) FILTER (due BETWEEN snapshot_date AND week_start + 6), 0)
           - (week_no + 1) * weekly_need AS projected_qty,
       round(projected_qty, 6) < 0 AS is_short
FROM weeks LEFT JOIN purchases USING (product_id)
GROUP BY product_id, product_code, week_start, week_no, weekly_need, on_hand

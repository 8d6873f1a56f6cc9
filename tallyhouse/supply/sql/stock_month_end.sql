-- uses: stock_ledger
WITH legs AS (
    SELECT product_id, date_trunc('month', moved_at AT TIME ZONE 'UTC')::DATE AS month_date, signed_qty
    FROM stock_ledger
    WHERE in_main_warehouse AND move_state = 'done' AND product_id IS NOT NULL AND month_date < DATE '2026-08-01'
), months AS (
    SELECT product_id, unnest(generate_series(min(month_date), DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month_date
    FROM legs GROUP BY product_id
)
SELECT product_id, month_date,
       coalesce(sum(signed_qty) FILTER (signed_qty > 0), 0) AS qty_in,
       coalesce(sum(-signed_qty) FILTER (signed_qty < 0), 0) AS qty_out,
       sum(sum(signed_qty)) OVER (PARTITION BY product_id ORDER BY month_date) AS closing_qty
FROM months LEFT JOIN legs USING (product_id, month_date)
GROUP BY product_id, month_date

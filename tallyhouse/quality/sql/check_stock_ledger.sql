-- uses: live, stock_ledger, stock_positions, product_dimensions
WITH moved AS (
    SELECT product_id, location_id, sum(signed_qty) AS booked FROM stock_ledger WHERE move_state = 'done' GROUP BY ALL
), held AS (
    SELECT product_id, location_id, sum(quantity) AS counted FROM stock_positions GROUP BY ALL
)
SELECT product_id, location_id, coalesce(booked, 0) AS ledger_qty, coalesce(counted, 0) AS balance_qty,
       ledger_qty - balance_qty AS difference,
       CASE WHEN counted IS NULL THEN 'no_balance' WHEN booked IS NULL THEN 'no_moves' ELSE 'drift' END AS reason
FROM moved FULL JOIN held USING (product_id, location_id)
WHERE abs(difference) > 0.001
  AND product_id IN (SELECT product_id FROM product_dimensions WHERE is_storable)
  AND location_id IN (SELECT id FROM live WHERE model = 'location' AND kind = 'internal')

-- uses: stock_ledger
SELECT product_id, location_id, sum(signed_qty) AS balance, count(*) AS leg_count, max(moved_at) AS last_moved_at
FROM stock_ledger
WHERE move_state = 'done' AND product_id IS NOT NULL AND location_id IS NOT NULL
GROUP BY ALL

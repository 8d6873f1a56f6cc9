-- uses: live, stock_ledger, stock_positions, product_dimensions
WITH stock AS (
    SELECT product_id, sum(quantity) AS on_hand FROM stock_positions WHERE company = 1 AND in_main_warehouse
    GROUP BY ALL
), arrivals AS (
    SELECT d.product_id, move_id, d.signed_qty AS quantity,
           DATE '2026-07-05' - (d.moved_at AT TIME ZONE 'UTC')::DATE AS age
    FROM stock_ledger d
    JOIN stock_ledger s USING (move_id)
    JOIN live m ON m.model = 'move' AND m.id = move_id AND m.company = 1
    WHERE d.leg = 'dest' AND d.in_main_warehouse AND s.leg = 'src' AND NOT s.in_main_warehouse
      AND d.move_state = 'done' AND d.signed_qty > 0
), remains AS (
    SELECT product_id, age, least(quantity, greatest(
        on_hand + quantity - sum(quantity) OVER (PARTITION BY product_id ORDER BY age, move_id), 0)) AS remaining
    FROM arrivals JOIN stock USING (product_id)
    WHERE age BETWEEN 0 AND 365
)
SELECT product_id, product_code, on_hand,
       coalesce(sum(remaining) FILTER (age <= 30), 0) AS up_to_30_days,
       coalesce(sum(remaining) FILTER (age BETWEEN 31 AND 90), 0) AS up_to_90_days,
       coalesce(sum(remaining) FILTER (age BETWEEN 91 AND 180), 0) AS up_to_180_days,
       coalesce(sum(remaining) FILTER (age > 180), 0) AS up_to_365_days,
       on_hand - coalesce(sum(remaining), 0) AS older, older * standard_cost AS older_value_chf
FROM stock JOIN product_dimensions USING (product_id) LEFT JOIN remains USING (product_id)
WHERE on_hand > 0
GROUP BY product_id, product_code, on_hand, standard_cost

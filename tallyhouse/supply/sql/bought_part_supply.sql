-- uses: live, product_dimensions, stock_positions, purchase_line_status
WITH offers AS (
    SELECT unnest([s.template_id, v.template_id]) AS template_id
    FROM live s LEFT JOIN live v ON v.model = 'variant' AND v.id = s.product_id
    WHERE s.model = 'supplier_price' AND (s.date_end IS NULL OR s.date_end >= DATE '2026-07-06')
), stock AS (
    SELECT product_id, sum(quantity) AS quantity FROM stock_positions WHERE company = 1 AND in_main_warehouse
    GROUP BY ALL
), arrivals AS (
    SELECT product_id, (planned_at AT TIME ZONE 'Europe/Zurich')::DATE AS arrival_date, qty_remaining
    FROM purchase_line_status
    WHERE is_open
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY abs(arrival_date - DATE '2026-07-06') NULLS FIRST,
        line_id) = 1
)
SELECT product_id, product_code, coalesce(quantity, 0) AS on_hand, arrival_date,
       coalesce(qty_remaining, 0) AS arrival_qty
FROM product_dimensions
SEMI JOIN offers USING (template_id)
ANTI JOIN (SELECT template_id FROM live WHERE model = 'bom' AND is_active AND bom_type = 'normal') USING (template_id)
LEFT JOIN stock USING (product_id)
LEFT JOIN arrivals USING (product_id)
WHERE is_active AND is_storable AND is_purchasable AND coalesce(company, 1) = 1
  AND NOT (coalesce(part_number, '') LIKE '/%' AND on_hand = 0)

-- uses: bom_leaf_components, product_dimensions, dated_vendor_prices
WITH runs(run_day, is_backfill) AS (
    VALUES (DATE '2026-07-05', false), (DATE '2026-06-14', true), (DATE '2026-06-21', true),
           (DATE '2026-06-28', true), (DATE '2026-07-05', true)
)
SELECT l.is_backfill, date_trunc('week', l.run_day)::DATE AS snapshot_week, root_id, component_id,
       root.product_role AS root_role, qty_per_unit, part.standard_cost AS average_cost, unit_price_chf AS vendor_cost,
       average_cost * qty_per_unit AS average_line_cost, vendor_cost * qty_per_unit AS vendor_line_cost,
       nullif(concat_ws(',',
           CASE WHEN v.product_id IS NULL THEN 'missing_vendor_price' END,
           CASE WHEN vendor_cost = 0 THEN 'zero_vendor_price' END,
           CASE WHEN average_cost IS NULL THEN 'missing_avco' END,
           CASE WHEN average_cost = 0 THEN 'zero_avco' END,
           CASE WHEN is_expired THEN 'expired_vendor_price' END,
           CASE WHEN vendor_cost <> 0 AND average_cost <> 0
                 AND round(greatest(vendor_cost / average_cost, average_cost / vendor_cost), 9) > 20
                THEN 'extreme_ratio' END
       ), '') AS price_flags
FROM (SELECT * FROM bom_leaf_components, runs) l
JOIN product_dimensions root ON root.product_id = root_id
JOIN product_dimensions part ON part.product_id = component_id
LEFT JOIN dated_vendor_prices v ON v.product_id = component_id AND v.run_day = l.run_day
    AND v.is_backfill = l.is_backfill

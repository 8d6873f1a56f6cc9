-- uses: bom_cost_current
SELECT component_id, price_flags, average_cost, vendor_cost, count(*) AS root_count,
       count(*) FILTER (root_role = 'end_product') AS end_product_count,
       abs(coalesce(vendor_cost, 0) - coalesce(average_cost, 0)) * coalesce(sum(abs(qty_per_unit)), 0) AS cost_gap
FROM bom_cost_current
WHERE price_flags IS NOT NULL
GROUP BY component_id, price_flags, average_cost, vendor_cost

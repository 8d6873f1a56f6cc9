-- uses: bom_leaf_components, product_dimensions
SELECT component_id, count(*) AS root_count, count(*) FILTER (root.product_role = 'end_product') AS end_product_count,
       min(qty_per_unit) AS min_qty, max(qty_per_unit) AS max_qty, max(max_depth) AS max_depth, part.take_rate,
       end_product_count > 0 AND (part.take_rate IS NULL OR part.take_rate = 0) AS is_unplanned
FROM bom_leaf_components
LEFT JOIN product_dimensions root ON root.product_id = root_id
LEFT JOIN product_dimensions part ON part.product_id = component_id
GROUP BY component_id, part.take_rate

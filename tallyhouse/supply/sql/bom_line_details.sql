-- uses: live, bom_headers, product_dimensions
SELECT l.id AS line_id, b.parent_id, b.bom_id, b.bom_type, bom_is_active, is_phantom, is_subcontract, output_qty,
       l.product_id AS component_id, l.product_qty AS component_qty, c.product_code AS component_code,
       c.product_name AS component_name, parent_code, parent_name
FROM live l
JOIN bom_headers b ON b.bom_id = l.bom_id
LEFT JOIN product_dimensions c ON c.product_id = l.product_id
WHERE model = 'bom_line'

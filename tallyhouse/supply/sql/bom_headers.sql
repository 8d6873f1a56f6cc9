-- uses: live, product_dimensions
SELECT b.id AS bom_id, b.template_id, p.product_id AS parent_id, p.product_code AS parent_code,
       p.product_name AS parent_name, bom_type, b.is_active AS bom_is_active, bom_type = 'phantom' AS is_phantom,
       bom_type = 'subcontract' AS is_subcontract, product_qty AS output_qty
FROM live b LEFT JOIN product_dimensions p ON p.template_id = b.template_id
WHERE model = 'bom'

-- uses: live, partner_organizations, product_dimensions
SELECT l.id AS line_id, l.order_id, o.order_state, organization_id AS customer_id, organization_name AS customer_name,
       l.product_id, p.product_code, p.product_name, p.category_path, c.title AS currency, l.quantity, l.price_unit,
       l.discount,
       (p.product_type = 'consu' AND NOT regexp_matches(coalesce(p.category_path, ''), '(?i)licen|service')) IS TRUE
           AS is_physical
FROM live l
JOIN live o ON o.model = 'sale_order' AND o.id = l.order_id
LEFT JOIN partner_organizations v ON v.partner_id = l.partner_id
LEFT JOIN product_dimensions p ON p.product_id = l.product_id
LEFT JOIN live c ON c.model = 'currency' AND c.id = l.currency_id
WHERE l.model = 'sale_line' AND l.display_type IS NULL

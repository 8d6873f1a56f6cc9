-- uses: live, partner_organizations, erp_users, product_dimensions
SELECT l.id AS line_id, l.order_id, o.order_state, user_name AS buyer_name, organization_id AS vendor_id,
       organization_name AS vendor_name, l.product_id, p.product_code, p.product_name, l.planned_at, l.quantity,
       l.quantity - coalesce(l.qty_received, 0) AS qty_remaining,
       o.order_state IN ('sent', 'purchase') AND qty_remaining > 0 AS is_open
FROM live l
JOIN live o ON o.model = 'purchase_order' AND o.id = l.order_id
LEFT JOIN partner_organizations v ON v.partner_id = l.partner_id
LEFT JOIN erp_users u ON u.user_id = o.user_id
LEFT JOIN product_dimensions p ON p.product_id = l.product_id
WHERE l.model = 'purchase_line' AND l.display_type IS NULL

-- uses: live, partner_organizations, erp_users, sale_line_details
WITH goods AS (
    SELECT order_id, count(*) FILTER (is_physical) AS physical_lines
    FROM sale_line_details WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT o.id AS order_id, o.order_name, o.company, organization_id AS customer_id, organization_name AS customer_name,
       user_name AS seller_name, c.title AS currency, o.order_state = 'sale' AS is_confirmed,
       o.order_state = 'cancel' AS is_cancelled, (o.legacy_ids LIKE '%,%') IS TRUE AS is_merged,
       coalesce(len(string_split(o.legacy_ids, ',')), 0)::INTEGER AS legacy_count,
       (physical_lines > 0) IS TRUE AS has_physical, (physical_lines = 0) IS TRUE AS is_service_only,
       (organization_name = 'Group Subsidiary Corp.') IS TRUE AS is_intercompany
FROM live o
LEFT JOIN partner_organizations v ON v.partner_id = o.partner_id
LEFT JOIN erp_users u ON u.user_id = o.user_id
LEFT JOIN live c ON c.model = 'currency' AND c.id = o.currency_id
LEFT JOIN goods ON goods.order_id = o.id
WHERE o.model = 'sale_order'

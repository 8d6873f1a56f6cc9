-- uses: live, partner_organizations, erp_users
WITH counted AS (
    SELECT *, (SELECT count(*) FROM live l
               WHERE l.model = 'purchase_line' AND l.order_id = o.id AND l.quantity > coalesce(l.qty_received, 0))
                   AS open_lines
    FROM live o WHERE model = 'purchase_order'
)
SELECT id AS order_id, order_name, order_state, organization_id AS vendor_id, organization_name AS vendor_name,
       user_name AS buyer_name, open_lines, open_lines > 0 AND order_state IN ('purchase', 'done') AS is_open,
       order_state = 'cancel' AS is_cancelled
FROM counted LEFT JOIN partner_organizations USING (partner_id) LEFT JOIN erp_users USING (user_id)

-- uses: live
WITH partners AS (
    SELECT *,
           EXISTS (SELECT 1 FROM live o WHERE o.model = 'purchase_order' AND o.partner_id = p.id) AS has_purchases,
           EXISTS (SELECT 1 FROM erp_orders o JOIN live b ON b.model = 'partner' AND b.id = o.partner_id
                   WHERE o.model = 'sale_order' AND coalesce(b.parent_id, b.id) = p.id) AS has_sales,
           EXISTS (SELECT 1 FROM live u WHERE u.model = 'user' AND u.partner_id = p.id) AS is_user
    FROM live p WHERE model = 'partner'
)
SELECT id AS organization_id, partner_name AS organization_name, is_company, is_active,
       coalesce(supplier_rank, 0) > 0 OR has_purchases AS is_vendor,
       coalesce(customer_rank, 0) > 0 OR has_sales AS is_customer
FROM partners
WHERE is_company OR (NOT is_company AND parent_id IS NULL AND NOT is_user AND (has_purchases OR has_sales))

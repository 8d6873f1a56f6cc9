-- uses: live, stored_erp_rows
WITH rules(reference_name, target, severity) AS (
    VALUES ('move.product_id', 'variant', 'error'), ('bom_line.product_id', 'variant', 'error'),
           ('bom_line.bom_id', 'bom', 'error'), ('variant.template_id', 'template', 'error'),
           ('sale_line.order_id', 'sale_order', 'error'), ('purchase_line.order_id', 'purchase_order', 'error'),
           ('move.transfer_id', 'transfer', 'warn'), ('quant.location_id', 'location', 'warn'),
           ('sale_order.partner_id', 'partner', 'warn')
), pointers AS (
    SELECT model || '.' || name AS reference_name, missing_id, id AS row_id
    FROM live UNPIVOT (missing_id FOR name IN (product_id, bom_id, template_id, order_id, transfer_id, location_id,
        partner_id))
)
SELECT reference_name, missing_id, severity,
       CASE WHEN s.deleted_at IS NOT NULL THEN 'deleted' WHEN s.company = 8 THEN 'excluded' ELSE 'absent' END AS cause,
       count(*) AS orphan_rows, min(row_id) AS first_orphan_id
FROM pointers
JOIN rules USING (reference_name)
ANTI JOIN live ON live.model = target AND live.id = missing_id
LEFT JOIN stored_erp_rows s ON s.model = target AND s.id = missing_id
GROUP BY ALL

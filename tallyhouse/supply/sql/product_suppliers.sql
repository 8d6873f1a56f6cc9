-- uses: live
WITH lists AS (
    SELECT template_id,
           list(struct_pack(partner_id, price_unit, quantity) ORDER BY sequence_no NULLS FIRST, id) AS offers
    FROM live WHERE model = 'supplier_price' AND template_id IS NOT NULL GROUP BY ALL
)
SELECT l.template_id, offers[1].partner_id AS supplier_id, p.partner_name AS supplier_name,
       offers[1].price_unit AS price, offers[1].quantity AS min_quantity,
       [o.partner_id FOR o IN offers[2:] IF o.partner_id IS NOT NULL] AS other_supplier_ids
FROM lists l LEFT JOIN live p ON p.model = 'partner' AND p.id = offers[1].partner_id

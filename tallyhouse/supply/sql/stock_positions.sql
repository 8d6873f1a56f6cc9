-- uses: live
SELECT q.id AS quant_id, q.product_id, q.location_id, q.lot_id, q.company, v.product_code,
       coalesce(try_cast(t.name_json AS JSON) ->> 'en_GB', try_cast(t.name_json AS JSON) ->> 'en_US') AS product_name,
       l.title AS location_path, l.kind AS location_kind,
       (l.kind = 'internal' AND l.parent_path LIKE '1/7/%') IS TRUE AS in_main_warehouse,
       q.quantity, q.quantity - coalesce(q.reserved_quantity, 0) AS available
FROM live q
LEFT JOIN live v ON v.model = 'variant' AND v.id = q.product_id
LEFT JOIN live t ON t.model = 'template' AND t.id = v.template_id
LEFT JOIN live l ON l.model = 'location' AND l.id = q.location_id
WHERE q.model = 'quant' AND q.quantity IS NOT NULL

-- uses: live, product_dimensions
SELECT m.id AS move_id, leg, m.product_id, p.product_code,
       if(leg = 'dest', m.location_dest_id, m.location_id) AS location_id,
       if(leg = 'dest', d.kind = 'internal' AND d.parent_path LIKE '1/7/%',
                        s.kind = 'internal' AND s.parent_path LIKE '1/7/%') IS TRUE AS in_main_warehouse,
       coalesce(m.done_at, m.scheduled_at) AS moved_at, m.move_state,
       CASE WHEN m.scrap_id IS NOT NULL OR m.is_scrapped THEN 'scrap'
            WHEN m.is_inventory THEN 'inventory_adjustment'
            WHEN m.returned_move_id IS NOT NULL THEN 'return'
            ELSE CASE s.kind || '>' || d.kind
                WHEN 'supplier>internal' THEN 'receipt'
                WHEN 'internal>customer' THEN 'delivery'
                WHEN 'internal>production' THEN 'manufacturing_consumption'
                WHEN 'production>internal' THEN 'manufacturing_output'
                WHEN 'internal>internal' THEN 'internal_transfer'
                ELSE 'other' END
       END AS move_type,
       m.move_state IN ('confirmed', 'waiting', 'partially_available', 'assigned') AS is_pending,
       if(leg = 'dest', m.quantity, 0 - m.quantity) AS signed_qty,
       signed_qty * coalesce(m.price_unit, 0) + 0 AS signed_value
FROM (SELECT *, unnest(['dest', 'src']) AS leg FROM live WHERE model = 'move') m
LEFT JOIN live s ON s.model = 'location' AND s.id = m.location_id
LEFT JOIN live d ON d.model = 'location' AND d.id = m.location_dest_id
LEFT JOIN product_dimensions p ON p.product_id = m.product_id
WHERE m.quantity IS NOT NULL AND m.is_done IS NOT NULL

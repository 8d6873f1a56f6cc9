-- uses: live, sale_order_flags, delivery_transfers, stock_ledger, sale_line_details
SELECT g.move_id, f.order_id, t.transfer_id, f.customer_id, f.customer_name,
       coalesce(l.product_name, 'product_id ' || m.product_id) AS item, l.currency, m.quantity,
       coalesce(l.price_unit, 0) * (1 - coalesce(l.discount, 0) / 100) < 0 AS is_price_anomaly,
       (m.quantity::DECIMAL(38, 6) * coalesce(l.price_unit, 0)::DECIMAL(38, 6)
           * (100 - coalesce(l.discount, 0)::DECIMAL(38, 6)) * 0.01)::DECIMAL(18, 2) AS amount
FROM sale_order_flags f
JOIN live o ON o.model = 'sale_order' AND o.id = f.order_id
JOIN delivery_transfers t ON t.sale_order_id = f.order_id AND t.kind = 'outgoing' AND t.state IN ('assigned', 'draft')
JOIN live m ON m.model = 'move' AND m.transfer_id = t.transfer_id
JOIN stock_ledger g ON g.move_id = m.id AND g.leg = 'dest' AND g.move_type = 'delivery'
LEFT JOIN sale_line_details l ON l.line_id = m.sale_line_id
WHERE f.company = 1 AND NOT f.is_intercompany AND regexp_matches(o.crm_status, '(?i)^(shipped|canceled)')

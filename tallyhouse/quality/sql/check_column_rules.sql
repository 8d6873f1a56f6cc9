-- uses: live
WITH checked AS (
    SELECT * FROM (
        SELECT model, id, product_id::VARCHAR AS product_id, quantity::VARCHAR AS quantity, is_done::VARCHAR AS is_done,
               partner_id::VARCHAR AS partner_id, product_code, order_state, product_type, move_state
        FROM live
    ) UNPIVOT INCLUDE NULLS (found_value FOR column_name IN (
        product_id, quantity, is_done, partner_id, product_code, order_state, product_type, move_state))
)
SELECT model, id, column_name, if(found_value IS NULL, 'not_null', 'accepted_values') AS rule_name, found_value
FROM checked
WHERE found_value IS NULL AND model || '.' || column_name IN (
          'move.product_id', 'move.quantity', 'move.is_done', 'quant.quantity', 'variant.product_code',
          'sale_order.order_state', 'sale_order.partner_id', 'purchase_order.order_state', 'purchase_order.partner_id')
   OR NOT list_contains(CASE model || '.' || column_name
          WHEN 'template.product_type' THEN ['consu', 'service']
          WHEN 'sale_order.order_state' THEN ['draft', 'sent', 'sale', 'cancel']
          WHEN 'purchase_order.order_state' THEN ['draft', 'sent', 'to approve', 'purchase', 'done', 'cancel']
          WHEN 'move.move_state' THEN ['draft', 'waiting', 'confirmed', 'partially_available', 'assigned', 'done',
              'cancel']
      END, found_value)

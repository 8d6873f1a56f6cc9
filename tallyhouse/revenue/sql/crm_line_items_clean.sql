-- uses: crm_objects_by_state
SELECT object_id AS line_item_id, texts['sku'] AS sku, nullif(texts['currency'], '') AS currency,
       numbers['quantity'] AS quantity, numbers['price'] AS price, numbers['amount'] AS amount,
       numbers['discount'] AS discount
FROM crm_objects_by_state
WHERE mirror_state = 'stored' AND object_type = 'line_items'

-- uses: crm_objects_by_state
SELECT object_id AS commission_id, texts['year'] AS year, texts['quarter'] AS quarter, texts['item_type'] AS item_type,
       texts['status'] AS status, numbers['sku_revenue'] AS sku_revenue,
       (texts['split_deal'] = 'true') IS TRUE AS is_split_deal,
       (status = 'Confirmed' AND sku_revenue > 0) IS TRUE AS is_counted
FROM crm_objects_by_state
WHERE mirror_state = 'stored' AND object_type = 'commissions' AND texts['year'] = '2026'

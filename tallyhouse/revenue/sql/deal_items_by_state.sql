-- uses: crm_objects_by_state, stored_edges, crm_association_load
WITH edges AS (
    SELECT 'stored' AS mirror_state, * FROM stored_edges
    UNION ALL BY NAME
    SELECT 'loaded' AS mirror_state, * FROM crm_association_load
)
SELECT DISTINCT e.mirror_state, d.dates['cloud_start_date'] AS start_date, from_id AS deal_id, to_id AS line_item_id,
       d.texts['dealstage'] AS stage_id, i.texts['sku'] AS sku,
       coalesce(nullif(i.texts['currency'], ''), nullif(d.texts['currency'], '')) AS currency,
       i.numbers['quantity'] AS quantity, i.numbers['price'] AS price, i.numbers['amount'] AS amount,
       i.numbers['discount'] AS discount
FROM edges e
JOIN crm_objects_by_state d ON d.mirror_state = e.mirror_state AND d.object_type = from_type AND d.object_id = from_id
JOIN crm_objects_by_state i ON i.mirror_state = e.mirror_state AND i.object_type = to_type AND i.object_id = to_id
WHERE from_type = 'deals' AND to_type = 'line_items' AND e.deleted_at IS NULL

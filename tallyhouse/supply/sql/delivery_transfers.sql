-- uses: live
SELECT t.id AS transfer_id, t.order_name AS transfer_name, t.sale_order_id, t.order_state AS state,
       t.ordered_at AS scheduled_at, k.kind,
       coalesce(try_cast(k.title AS JSON) ->> 'en_GB', try_cast(k.title AS JSON) ->> 'en_US') AS type_name,
       state = 'done' AS is_completed, state = 'cancel' AS is_cancelled,
       state IN ('assigned', 'draft') AS is_assigned_or_draft
FROM live t LEFT JOIN live k ON k.model = 'transfer_type' AND k.company IS NOT NULL AND k.id = t.transfer_type_id
WHERE t.model = 'transfer'

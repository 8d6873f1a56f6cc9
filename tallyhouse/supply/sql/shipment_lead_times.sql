-- uses: live, sale_order_flags
WITH listed AS (
    SELECT id, regexp_replace(unnest(string_split(legacy_ids, ',')), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS legacy_id
    FROM live WHERE model = 'sale_order' AND legacy_ids LIKE '%,%'
), sources AS (
    SELECT m.id, min(s.cleared_date) AS earliest, string_agg(DISTINCT s.order_name, ', ' ORDER BY s.order_name) AS names
    FROM listed m
    JOIN live s ON s.model = 'sale_order' AND s.order_state = 'cancel' AND s.legacy_ids = m.legacy_id AND s.id <> m.id
    GROUP BY m.id
)
SELECT f.order_id, o.pickup_date, date_trunc('week', o.pickup_date)::DATE AS pickup_week,
       coalesce(o.cleared_date, earliest) AS cleared_date, names AS source_orders,
       o.cleared_date IS NULL AND earliest IS NOT NULL AS is_recovered,
       (o.pickup_date - coalesce(o.cleared_date, earliest))::INTEGER AS lead_days,
       coalesce(lead_days >= 0, false) AS is_valid,
       coalesce(lead_days BETWEEN 0 AND 14, false) AS within_14,
       coalesce(lead_days BETWEEN 0 AND 7, false) AS within_7,
       CASE WHEN lead_days IS NULL THEN if(is_merged, 'merged', 'unexplained') END AS missing_reason
FROM sale_order_flags f
JOIN live o ON o.model = 'sale_order' AND o.id = f.order_id
LEFT JOIN sources ON sources.id = o.id
WHERE is_confirmed AND f.company = 1 AND NOT is_intercompany AND NOT is_service_only AND o.pickup_date IS NOT NULL

-- uses: live
-- The paths through all active bills, level by level, to one level beyond the limit.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT b.template_id, l.product_id, v.template_id AS next_template, l.product_qty
    FROM live l
    JOIN live b ON b.model = 'bom' AND b.id = l.bom_id AND b.is_active AND b.template_id IS NOT NULL
    LEFT JOIN live v ON v.model = 'variant' AND v.id = l.product_id
    WHERE l.model = 'bom_line' AND l.product_id IS NOT NULL AND l.product_qty > 0
), walk AS (
    SELECT *, 1 AS depth, 1::BIGINT AS paths FROM steps
    UNION ALL
    SELECT w.template_id, s.product_id, s.next_template, sum(w.product_qty * s.product_qty), depth + 1, sum(paths)
    FROM walk w JOIN steps s ON s.template_id = w.next_template
    WHERE depth < 16
    GROUP BY ALL
)
SELECT * FROM walk

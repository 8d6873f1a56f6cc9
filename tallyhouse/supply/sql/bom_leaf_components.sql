-- uses: live
WITH RECURSIVE chosen AS (
    SELECT * FROM live
    WHERE model = 'bom' AND is_active AND template_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY template_id ORDER BY sequence_no NULLS FIRST, id) = 1
), steps AS MATERIALIZED (
    SELECT b.template_id, l.product_id, v.template_id AS next_template,
           l.product_qty / nullif(b.product_qty, 0) AS weight
    FROM live l JOIN chosen b ON b.id = l.bom_id JOIN live v ON v.model = 'variant' AND v.id = l.product_id
    WHERE l.model = 'bom_line' AND l.product_qty > 0
), walk AS (
    SELECT v.id AS root_id, s.product_id, next_template, weight, 1 AS depth
    FROM live v JOIN steps s USING (template_id)
    WHERE v.model = 'variant' AND v.is_active
    UNION ALL
    SELECT root_id, s.product_id, s.next_template, sum(w.weight * s.weight), depth + 1
    FROM walk w JOIN steps s ON s.template_id = w.next_template
    WHERE depth < 15
    GROUP BY ALL
)
SELECT root_id, walk.product_id AS component_id, sum(weight) AS qty_per_unit, max(depth) AS max_depth
FROM walk ANTI JOIN chosen ON chosen.template_id = next_template
GROUP BY ALL

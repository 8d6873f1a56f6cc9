-- uses: bom_leaf_components, stock_positions
WITH free AS (
    SELECT product_id AS component_id, sum(available) AS stock
    FROM stock_positions WHERE company = 1 AND in_main_warehouse GROUP BY ALL HAVING stock > 0
), allowed AS (
    SELECT root_id, component_id, floor(round(coalesce(stock, 0) / qty_per_unit, 6))::BIGINT AS allows
    FROM bom_leaf_components LEFT JOIN free USING (component_id)
    WHERE qty_per_unit > 0
)
SELECT root_id, min(allows) AS units, first(component_id ORDER BY allows, component_id) AS limiting_component_id,
       count(*) AS component_count, count(*) FILTER (allows = 0) AS short_count
FROM allowed
GROUP BY root_id

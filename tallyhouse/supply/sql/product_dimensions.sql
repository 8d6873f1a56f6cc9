-- uses: live, erp_users, product_suppliers, sourcing_quadrants, planning_sheet_clean
WITH active_boms AS (
    SELECT * FROM live WHERE model = 'bom' AND is_active
), variants AS (
    SELECT *,
           EXISTS (SELECT 1 FROM active_boms b WHERE b.product_id = v.id)
               OR EXISTS (SELECT 1 FROM active_boms b WHERE b.product_id IS NULL AND b.template_id = v.template_id)
                   AS is_output,
           EXISTS (SELECT 1 FROM live l JOIN active_boms b ON b.id = l.bom_id
                   WHERE l.model = 'bom_line' AND l.product_id = v.id) AS is_component
    FROM live v
    WHERE model = 'variant' AND (is_active OR id IN (
        SELECT product_id FROM live WHERE model IN ('purchase_line', 'move', 'quant', 'bom', 'bom_line')))
)
SELECT v.id AS product_id, v.template_id, v.product_code,
       coalesce(try_cast(t.name_json AS JSON) ->> 'en_GB', try_cast(t.name_json AS JSON) ->> 'en_US') AS product_name,
       t.company, t.product_type, t.part_number, v.is_active AND t.is_active AS is_active, t.is_storable,
       t.is_purchasable, try_cast(try_cast(v.standard_price AS JSON) ->> '$."1"' AS DOUBLE) AS standard_cost,
       c.title AS category_path, e.title AS expert_name, try_cast(u.title AS JSON) ->> 'en_GB' AS unit_name,
       planner.user_name AS planner_name, s.supplier_name, q.quadrant, p.take_rate,
       CASE WHEN is_output THEN if(is_component, 'subassembly', 'end_product')
            ELSE if(is_component, 'component', '999') END AS product_role
FROM variants v
JOIN live t ON t.model = 'template' AND t.id = v.template_id
JOIN live c ON c.model = 'category' AND c.id = t.category_id
LEFT JOIN live e ON e.model = 'expert' AND e.id = t.expert_id
LEFT JOIN live u ON u.model = 'unit' AND u.id = t.unit_id
LEFT JOIN erp_users planner ON planner.user_id = t.planner_user_id
LEFT JOIN product_suppliers s ON s.template_id = v.template_id
LEFT JOIN sourcing_quadrants q ON q.product_code = v.product_code
LEFT JOIN planning_sheet_clean p ON p.product_code = v.product_code

-- uses: bom_cost_history
WITH weekly AS (
    SELECT snapshot_week, component_id, vendor_cost, count(*) AS root_count FROM bom_cost_history GROUP BY ALL
), moves AS (
    SELECT w.*, p.vendor_cost AS previous_cost, w.vendor_cost - p.vendor_cost AS cost_change,
           round(abs(cost_change), 6) AS size
    FROM weekly w JOIN weekly p ON p.component_id = w.component_id AND p.snapshot_week = w.snapshot_week - 7
)
SELECT snapshot_week, row_number() OVER (PARTITION BY snapshot_week ORDER BY size DESC, component_id)::INTEGER
           AS mover_rank,
       component_id, vendor_cost, previous_cost, cost_change, root_count
FROM moves
WHERE size > 0
QUALIFY mover_rank <= 20

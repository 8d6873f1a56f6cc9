-- uses: bom_cost_history
WITH weekly AS (
    SELECT snapshot_week, root_id, count(*) AS component_count, count(price_flags) AS flagged_count,
           count(*) - count(vendor_line_cost) AS unpriced_count,
           sum(average_line_cost) AS average_total, sum(vendor_line_cost) AS vendor_total
    FROM bom_cost_history GROUP BY ALL
)
SELECT w.*, p.vendor_total AS previous_vendor_total, w.vendor_total / nullif(p.vendor_total, 0) AS vendor_ratio
FROM weekly w LEFT JOIN weekly p ON p.root_id = w.root_id AND p.snapshot_week = w.snapshot_week - 7

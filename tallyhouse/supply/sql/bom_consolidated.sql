-- uses: planning_paths
SELECT template_id, product_id AS component_id, sum(product_qty) AS total_qty, max(depth) AS max_depth,
       sum(paths)::BIGINT AS path_count
FROM planning_paths
WHERE depth <= 15
GROUP BY ALL

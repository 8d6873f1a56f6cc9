-- uses: planning_paths
SELECT template_id, least(max(p.depth), 15) AS depth, max(p.depth) = 16 AS is_cut,
       bool_or(p.depth <= 15 AND next_template = template_id) IS TRUE AS is_on_loop,
       count(DISTINCT product_id) FILTER (p.depth <= 15) AS component_count
FROM planning_paths p
GROUP BY template_id

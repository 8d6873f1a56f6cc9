-- uses: live, sheet_lines
WITH found(check_name, key_text) AS (
    SELECT 'variant_code', product_code FROM live WHERE model = 'variant'
    UNION ALL
    SELECT 'stock_balance', product_id || '|' || location_id || concat('|', lot_id) FROM live WHERE model = 'quant'
    UNION ALL
    SELECT 'planning_code', texts[1] FROM sheet_lines WHERE sheet = 'planning'
    UNION ALL
    SELECT 'member_export', lower(texts[2]) || '|' || dates[6] FROM sheet_lines WHERE sheet = 'members'
)
SELECT *, count(*) AS occurrences FROM found WHERE key_text IS NOT NULL GROUP BY ALL HAVING occurrences > 1

SELECT 'erp_stock' AS table_name, * FROM erp_stock
UNION ALL BY NAME SELECT 'erp_products' AS table_name, * FROM erp_products
UNION ALL BY NAME SELECT 'erp_boms' AS table_name, * FROM erp_boms
UNION ALL BY NAME SELECT 'erp_orders' AS table_name, * FROM erp_orders
UNION ALL BY NAME SELECT 'erp_lines' AS table_name, * FROM erp_lines
UNION ALL BY NAME SELECT 'erp_partners' AS table_name, * FROM erp_partners
UNION ALL BY NAME SELECT 'erp_lookups' AS table_name, * FROM erp_lookups

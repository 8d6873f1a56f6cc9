-- uses: commission_register, sheet_entries
SELECT sku_revenue, count(*) AS row_count, sku_revenue * count(*) AS dropped_usd
FROM commission_register
WHERE is_counted AND item_type = 'License'
  AND sku_revenue NOT IN (SELECT numbers[1] FROM sheet_entries WHERE sheet = 'revenue_categories')
GROUP BY sku_revenue

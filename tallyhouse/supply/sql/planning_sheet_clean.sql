-- uses: sheet_entries
SELECT texts[1] AS product_code, texts[2] AS product_name, texts[3] AS owner, (texts[4] = 'y') IS TRUE AS is_buy_sku,
       numbers[5] AS take_rate, numbers[6] AS demand_per_day, numbers[7] AS lead_time_days, numbers[8] AS moq,
       numbers[9] AS safety_stock, numbers[10] AS min_qty, numbers[11] AS max_qty
FROM sheet_entries
WHERE sheet = 'planning'

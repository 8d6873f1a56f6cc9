-- uses: product_dimensions, planning_sheet_clean
SELECT product_id, product_code, DATE '2026-06-29' AS horizon_start, DATE '2026-06-29' + 42 AS horizon_end,
       owner, p.take_rate, lead_time_days, moq, safety_stock, demand_per_day,
       7 * demand_per_day AS weekly_demand, 42 * demand_per_day AS horizon_demand
FROM product_dimensions JOIN planning_sheet_clean p USING (product_code)
WHERE is_active AND is_purchasable AND is_buy_sku AND demand_per_day > 0

-- uses: commission_register, sheet_entries
SELECT year, quarter, item_type, round(sum(sku_revenue)::DECIMAL(38, 6), 2)::DOUBLE AS nrr_usd, 0::DOUBLE AS rr_usd,
       count(*) AS units_sold
FROM commission_register
WHERE is_counted AND item_type IN ('Drone', 'Payload')
GROUP BY year, quarter, item_type
UNION ALL
SELECT year, quarter, item_type,
       round((coalesce(sum(k.numbers[2]), 0) + (
           SELECT coalesce(sum(m.numbers[4]), 0) FROM sheet_entries m
           WHERE m.sheet = 'manual_nrr' AND m.texts[1] = c.year AND m.texts[2] = c.quarter
       ))::DECIMAL(38, 6), 2), round(coalesce(sum(k.numbers[3]), 0)::DECIMAL(38, 6), 2), NULL
FROM commission_register c JOIN sheet_entries k ON k.sheet = 'revenue_categories' AND k.numbers[1] = sku_revenue
WHERE is_counted AND item_type = 'License'
GROUP BY year, quarter, item_type

-- uses: revenue_months_by_state
SELECT deal_id, item_id AS line_item_id, month_date, even_usd, prorated_usd
FROM revenue_months_by_state
WHERE mirror_state = 'stored' AND kind = 'subscription'

-- uses: agreements_by_state
SELECT deal_id, item_id AS line_item_id, sku, term_years, stage_label, start_date, end_date, currency, amount,
       amount_usd, is_counted IS TRUE AS is_revenue_bearing
FROM agreements_by_state
WHERE mirror_state = 'stored' AND kind = 'subscription'

-- uses: revenue_months_by_state
SELECT item_id AS licence_id, month_date, licence_type, even_usd, prorated_usd
FROM revenue_months_by_state
WHERE mirror_state = 'stored' AND kind = 'licence'

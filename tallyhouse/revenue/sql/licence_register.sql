-- uses: agreements_by_state
SELECT item_id AS licence_id, licence_type, start_date, end_date, currency, amount, amount_usd, term_days, term_months,
       convention, is_counted IS TRUE AS in_scope,
       (DATE '2026-07-05' BETWEEN start_date AND end_date) IS TRUE AS is_running
FROM agreements_by_state
WHERE mirror_state = 'stored' AND kind = 'licence'

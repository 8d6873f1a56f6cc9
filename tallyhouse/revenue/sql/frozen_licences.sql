-- uses: agreements_by_state
SELECT item_id AS licence_id, licence_type, currency, amount, start_date, end_date, amount_usd, term_days, term_months,
       convention
FROM agreements_by_state
WHERE mirror_state = 'frozen'

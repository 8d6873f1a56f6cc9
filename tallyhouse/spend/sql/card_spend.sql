-- uses: completed_legs, merchant_classification, bank_accounts_current, sheet_entries
SELECT leg_key, completed_date AS spend_date, created_at, cardholder AS payer, t.texts[2] AS team, account_name,
       description, l.currency, total, spend_chf, vendor, spend_type, vendor IS NOT NULL AS is_ai_spend
FROM completed_legs l
JOIN merchant_classification USING (leg_key)
LEFT JOIN bank_accounts_current USING (account_id)
LEFT JOIN sheet_entries t ON t.sheet = 'teams' AND t.texts[1] = cardholder

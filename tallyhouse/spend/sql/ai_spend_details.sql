-- uses: ai_spend_report, merchant_classification, seat_months
SELECT r.*, category, family, spend_type, confidence, evidence, plan_kind, seat_tier, email
FROM ai_spend_report r
LEFT JOIN merchant_classification ON row_kind = 'card' AND row_key = leg_key
LEFT JOIN seat_months ON row_kind = 'seat' AND row_key = 'seat:' || month_date || ':' || email

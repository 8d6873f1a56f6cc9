-- uses: card_spend, merchant_classification, bank_legs_current, fetched_legs
WITH codes AS (
    SELECT leg_key, first(record ->> '$.merchant.category_code' ORDER BY coalesce(updated_at, created_at) DESC,
                          created_at DESC, arrival DESC, leg_index DESC) AS code
    FROM fetched_legs
    WHERE is_successful AND is_first
    GROUP BY leg_key
)
SELECT s.* EXCLUDE (spend_type, is_ai_spend), category, family, s.spend_type, confidence, evidence, plan_kind,
       is_ai_spend, transaction_id, transaction_type,
       nullif(regexp_replace(code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS merchant_category_code, fee,
       bill_amount AS original_amount, bill_currency AS original_currency
FROM card_spend s
JOIN merchant_classification USING (leg_key)
JOIN bank_legs_current USING (leg_key)
JOIN codes USING (leg_key)

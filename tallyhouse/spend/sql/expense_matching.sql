-- uses: bank_legs_current, bank_expenses_current
WITH payments AS (
    SELECT transaction_id, currency, completed_date AS spend_date, cardholder AS payer, description,
           -sum(amount) OVER (PARTITION BY transaction_id, currency) AS paid
    FROM bank_legs_current
    WHERE transaction_type = 'CARD_PAYMENT' AND state = 'COMPLETED' AND amount < 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id, currency ORDER BY leg_key) = 1
), pairs AS (
    SELECT p.*, amount, receipt_count, category, state = 'rejected' AS is_rejected,
           expense_id IS NOT NULL AND is_rejected IS NOT TRUE AS stands, stands AND e.currency = p.currency AS counts
    FROM payments p LEFT JOIN bank_expenses_current e USING (transaction_id)
)
SELECT transaction_id, currency, spend_date, payer, description, paid, sum(amount) FILTER (counts) AS claimed,
       count(*) FILTER (stands) AS expense_count, count(*) FILTER (is_rejected) AS rejected_count,
       CASE WHEN expense_count + rejected_count = 0 THEN 'no_expense'
            WHEN expense_count = 0 THEN 'claim_rejected'
            WHEN count(*) FILTER (counts) = 0 THEN 'currency_differs'
            WHEN claimed IS DISTINCT FROM paid THEN 'amount_differs'
            WHEN bool_or(counts AND receipt_count = 0) THEN 'no_receipt'
            WHEN bool_or(counts AND category IS NULL) THEN 'no_category'
            ELSE 'complete' END AS finding
FROM pairs
GROUP BY transaction_id, currency, spend_date, payer, description, paid

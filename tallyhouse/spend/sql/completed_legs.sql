-- uses: bank_legs_current
SELECT *, coalesce(amount, 0) + coalesce(fee, 0) AS total,
       (-total * CASE currency WHEN 'CHF' THEN 1.00 WHEN 'USD' THEN 0.84 WHEN 'EUR' THEN 0.94 WHEN 'GBP' THEN 1.10 END)
           ::DECIMAL(18, 2) AS spend_chf
FROM bank_legs_current
WHERE state = 'COMPLETED' AND completed_date >= DATE '2026-01-01'

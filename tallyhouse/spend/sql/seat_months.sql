-- uses: seat_history
WITH covered AS (
    SELECT *, unnest(generate_series(date_trunc('month', valid_from), least(valid_to, DATE '2026-07-01'),
               INTERVAL 1 MONTH))
                  ::DATE AS month_date
    FROM seat_history WHERE status = 'active'
)
SELECT email, month_date, version_no, display_name, if(tier = 'premium', 'premium', 'basic') AS seat_tier,
       if(tier = 'premium', 125, 25)::DECIMAL(18, 2) AS price_chf
FROM covered
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY email, month_date)

-- uses: agreements_by_state
WITH spread AS (
    SELECT a.*, calendar.first_day::DATE AS month_date, coalesce(amount_usd, amount) AS value_usd,
           least(end_date, last_day(month_date) + 1) - greatest(start_date, month_date) AS active_days
    FROM agreements_by_state a
    JOIN generate_series(DATE '2020-01-01', DATE '2030-12-01', INTERVAL 1 MONTH) calendar(first_day)
      ON first_day BETWEEN date_trunc('month', start_date) AND end_date
    WHERE is_counted AND amount IS NOT NULL AND end_date > start_date
)
SELECT *,
       value_usd / if(kind = 'subscription' OR currency IN ('USD', 'EUR', 'CHF'),
                      term_months, nullif(round(term_days / 30.44), 0)) AS even_usd,
       CASE WHEN active_days > 0 THEN value_usd * active_days / term_days END AS prorated_usd
FROM spread

-- uses: seat_months, seat_usage
WITH used AS (
    SELECT email, date_trunc('month', period_start)::DATE AS month_date, sum(requests) AS asked, sum(spend_usd) AS spent
    FROM seat_usage WHERE email IS NOT NULL AND period_start IS NOT NULL GROUP BY ALL
)
SELECT email, month_date, seat_tier, price_chf, coalesce(asked, 0) AS requests, coalesce(spent, 0) AS spend_usd,
       CASE WHEN seat_tier IS NULL THEN 'no_seat' WHEN requests > 0 THEN 'used' ELSE 'idle' END AS finding
FROM (SELECT * FROM seat_months WHERE month_date IN (SELECT month_date FROM used))
FULL JOIN used USING (email, month_date)

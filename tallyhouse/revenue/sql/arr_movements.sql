-- uses: revenue_months_by_state
WITH totals AS (
    SELECT month_date, licence_type,
           [round(coalesce(12 * total, 0)::DECIMAL(24, 6), 2)::DOUBLE FOR total IN [
               sum(even_usd) FILTER (start_date < month_date), sum(even_usd) FILTER (start_date >= month_date),
               sum(even_usd), sum(even_usd) FILTER (end_date <= last_day(month_date))
           ]] AS usd,
           count(*) FILTER (start_date >= month_date) AS new_items,
           count(*) FILTER (end_date <= last_day(month_date)) AS expiring_items
    FROM revenue_months_by_state
    WHERE mirror_state = 'stored'
    GROUP BY month_date, licence_type
)
SELECT month_date, licence_type, usd[1] AS carried_usd, usd[2] AS new_usd, usd[3] AS arr_usd, usd[4] AS expiring_usd,
       new_items, expiring_items
FROM totals

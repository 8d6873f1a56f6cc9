-- uses: revenue_months_by_state
SELECT mirror_state, month_date, licence_type,
       round(fsum(even_usd)::DECIMAL(38, 6), 2) AS even_total,
       round(fsum(prorated_usd)::DECIMAL(38, 6), 2) AS prorated_total,
       count(DISTINCT item_id) AS item_count
FROM revenue_months_by_state
GROUP BY ALL

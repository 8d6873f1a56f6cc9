-- uses: revenue_months_by_state, arr_baseline
SELECT month_date, licence_type, baseline_usd, coalesce(sum(even_usd), 0) AS recomputed_usd
FROM arr_baseline
LEFT JOIN (SELECT * FROM revenue_months_by_state WHERE mirror_state = 'frozen') USING (month_date, licence_type)
WHERE licence_type <> 'Cloud'
GROUP BY ALL
HAVING round(abs(recomputed_usd - baseline_usd), 6) > 1

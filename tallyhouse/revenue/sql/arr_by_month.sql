-- uses: monthly_revenue_by_state, arr_baseline
SELECT month_date, licence_type, even_total::DOUBLE AS even_usd, prorated_total::DOUBLE AS prorated_usd, baseline_usd,
       12 * even_usd AS arr_even_usd, 12 * prorated_usd AS arr_prorated_usd, 12 * baseline_usd AS arr_baseline_usd,
       round(coalesce(even_total, 0) - coalesce(baseline_usd, 0)::DECIMAL(30, 6), 2)::DOUBLE AS drift_usd,
       (coalesce(prorated_total, 0) - coalesce(even_total, 0))::DOUBLE AS method_delta_usd, item_count,
       CASE WHEN baseline_usd IS NULL AND even_usd <> 0 THEN 'not_in_baseline'
            WHEN drift_usd BETWEEN -1 AND 1 THEN 'match'
            ELSE 'drift' END AS reason
FROM (SELECT * FROM monthly_revenue_by_state WHERE mirror_state = 'stored')
FULL JOIN arr_baseline USING (month_date, licence_type)

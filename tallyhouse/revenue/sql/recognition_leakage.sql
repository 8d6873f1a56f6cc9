-- uses: revenue_months_by_state
WITH totals AS (
    SELECT item_id, licence_type, convention, value_usd, count(*) AS months,
           sum(coalesce(even_usd, 0)) AS even_total, sum(coalesce(prorated_usd, 0)) AS prorated_total
    FROM revenue_months_by_state
    WHERE mirror_state = 'stored' AND kind = 'licence' AND year(start_date) >= 2020 AND year(end_date) <= 2030
    GROUP BY ALL
)
SELECT licence_type, convention, count(*) AS licences, sum(months)::BIGINT AS month_rows,
       sum(value_usd) AS contract_usd, sum(even_total) AS even_usd, sum(prorated_total) AS prorated_usd,
       count(*) FILTER (even_total - value_usd > 0.01) AS over_recognized
FROM totals
GROUP BY ALL

-- uses: licence_register
SELECT licence_type, convention, count(*) AS licences, count(*) FILTER (is_running) AS running,
       count(*) FILTER (is_expiring) AS expiring_next_quarter,
       coalesce(sum(amount_usd) FILTER (is_running), 0) AS running_usd,
       coalesce(sum(amount_usd) FILTER (is_expiring), 0) AS expiring_usd,
       count(*) FILTER (is_running AND amount_usd IS NULL) AS running_unvalued
FROM (SELECT *, end_date BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' AS is_expiring FROM licence_register)
GROUP BY ALL

-- uses: monthly_revenue_by_state
SELECT month_date, licence_type,
       12 * coalesce(max(even_total) FILTER (mirror_state = 'stored'), 0)::DOUBLE AS arr_before_usd,
       12 * coalesce(max(even_total) FILTER (mirror_state = 'loaded'), 0)::DOUBLE AS arr_after_usd,
       round(arr_after_usd - arr_before_usd, 2) AS change_usd,
       coalesce(max(item_count) FILTER (mirror_state = 'stored'), 0) AS items_before,
       coalesce(max(item_count) FILTER (mirror_state = 'loaded'), 0) AS items_after
FROM monthly_revenue_by_state
WHERE mirror_state <> 'frozen'
GROUP BY month_date, licence_type

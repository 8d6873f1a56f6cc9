-- uses: clear_to_build_snapshot, product_dimensions
WITH figures AS (
    SELECT s.*, product_name, round(round(7 * on_hand / nullif(weekly_need, 0), 6)) AS runway_days,
           CASE WHEN s.take_rate IS NULL THEN 'Take Rate is Missing' END AS missing
    FROM clear_to_build_snapshot s JOIN product_dimensions USING (product_id)
)
SELECT product_id, '[' || product_code || '] ' || product_name AS label,
       coalesce(missing, printf('%g', round(weekly_need, 4) + 0)) AS need_text,
       coalesce(missing, printf('%g', round(six_week_demand, 4) + 0)) AS demand_text,
       coalesce(missing, printf('%g', on_hand - round(six_week_demand, 4) + 0)) AS balance_text,
       coalesce(missing, if(weekly_need = 0, 'No demand', printf('%g', round(round(on_hand / weekly_need, 6)) + 0)))
           AS coverage_text,
       coalesce(missing, CASE WHEN weekly_need <= 0 THEN 'No demand'
                              WHEN abs(runway_days) <= 36500
                                  THEN strftime(snapshot_date + runway_days::INTEGER, '%V/%G') END)
           AS runway_text
FROM figures

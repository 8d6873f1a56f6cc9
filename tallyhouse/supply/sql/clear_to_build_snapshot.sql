-- uses: bought_part_supply, planning_sheet_clean
SELECT DATE '2026-07-06' AS snapshot_date, product_id, product_code, on_hand, arrival_date, arrival_qty, take_rate,
       18 * take_rate AS weekly_need, 108 * take_rate AS six_week_demand,
       CASE WHEN take_rate IS NULL THEN 1
            WHEN take_rate = 0 THEN 2
            WHEN on_hand >= six_week_demand THEN 3
            WHEN on_hand >= coalesce(min_qty, 0) THEN 4
            WHEN arrival_date IS NULL THEN 5
            WHEN arrival_date <= snapshot_date THEN 6
            WHEN on_hand < coalesce(demand_per_day, 0) * (arrival_date - snapshot_date) THEN 7
            ELSE 8 END AS rule_no,
       CASE WHEN rule_no = 1 THEN 'Take Rate is Missing'
            WHEN rule_no IN (2, 3) THEN 'OK'
            WHEN rule_no IN (4, 8) THEN 'MONITOR'
            ELSE 'ESCALATE' END AS status
FROM bought_part_supply LEFT JOIN planning_sheet_clean USING (product_code)

-- uses: clear_to_build_snapshot, product_dimensions, planning_sheet_clean
SELECT snapshot_date, product_id, s.product_code, p.product_name, part_number, category_path, supplier_name, min_qty,
       max_qty, demand_per_day, on_hand, on_hand - six_week_demand AS balance, arrival_date, arrival_qty, status,
       ['the planning sheet has no take rate', 'no unit needs the part', 'stock covers the horizon',
        'stock is short of the horizon but not below its minimum', 'no dated purchase is open',
        'the nearest purchase is due or overdue', 'stock runs out before the nearest purchase arrives',
        'stock lasts until the nearest purchase arrives'][rule_no] AS reason
FROM clear_to_build_snapshot s
LEFT JOIN product_dimensions p USING (product_id)
LEFT JOIN planning_sheet_clean c ON c.product_code = s.product_code

-- uses: card_spend, seat_months, member_snapshots
WITH pooled AS (
    SELECT * FROM card_spend WHERE payer = 'Quillon Varnaskel' AND vendor = 'Zephrax'
), allocated AS (
    SELECT 'card' AS row_kind, leg_key AS row_key, spend_date, vendor, coalesce(payer, 'Unknown') AS person, team,
           spend_chf, person AS who
    FROM card_spend ANTI JOIN pooled USING (leg_key)
    WHERE is_ai_spend
    UNION ALL
    SELECT 'seat', 'seat:' || month_date || ':' || email, month_date + 15, 'Zephrax', display_name, NULL, price_chf,
           email
    FROM seat_months
    WHERE last_day(month_date) >= (SELECT min(spend_date) FROM pooled WHERE spend_type = 'subscription / seat inferred')
      AND month_date <= (SELECT greatest(max(export_date), DATE '2026-06-01') FROM member_snapshots)
)
SELECT row_kind, row_key, sha256(row_key || '|' || row_kind || '|' || who) AS allocation_id, spend_date, vendor, person,
       team, spend_chf
FROM allocated

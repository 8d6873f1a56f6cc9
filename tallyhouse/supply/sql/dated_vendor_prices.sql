-- uses: live
-- Vendor prices of today's run, and of each week's last backfill run with the rates known by then.
WITH runs(run_day, is_backfill) AS (
    VALUES (DATE '2026-07-05', false), (DATE '2026-06-14', true), (DATE '2026-06-21', true),
           (DATE '2026-06-28', true), (DATE '2026-07-05', true)
), chosen AS (
    SELECT runs.*, v.id AS variant_id, s.*, (s.date_end < run_day) IS TRUE AS is_expired
    FROM runs, live s
    JOIN live v ON v.model = 'variant' AND v.is_active AND v.template_id = s.template_id
    WHERE s.model = 'supplier_price' AND coalesce(s.product_id, v.id) = v.id
    QUALIFY row_number() OVER (
        PARTITION BY run_day, is_backfill, v.id
        ORDER BY coalesce(try_cast(regexp_extract(s.vendor_priority, '^[\s\pZ]*(-?\d+)(\.0+)?[\s\pZ]*$', 1) AS DOUBLE),
            999),
                 s.sequence_no NULLS FIRST, is_expired, s.quantity NULLS FIRST, s.id) = 1
), rates AS (
    SELECT runs.*, currency_id, rate
    FROM runs, live
    WHERE model = 'rate' AND company = 1 AND (is_backfill AND rate_date > run_day) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY run_day, is_backfill, currency_id ORDER BY rate_date DESC NULLS LAST,
        id DESC) = 1
)
SELECT s.run_day, s.is_backfill, variant_id AS product_id, s.partner_id AS vendor_id, p.partner_name AS vendor_name,
       c.title AS currency, is_expired, s.price_unit * (1 - coalesce(s.discount, 0) / 100) AS net_price,
       net_price * coalesce(bought.factor, 1) / nullif(coalesce(base.factor, 1), 0) / nullif(coalesce(r.rate, 1), 0)
           AS unit_price_chf
FROM chosen s
LEFT JOIN rates r USING (run_day, is_backfill, currency_id)
LEFT JOIN live p ON p.model = 'partner' AND p.id = s.partner_id
LEFT JOIN live c ON c.model = 'currency' AND c.id = s.currency_id
LEFT JOIN live t ON t.model = 'template' AND t.id = s.template_id
LEFT JOIN live base ON base.model = 'unit' AND base.id = t.unit_id
LEFT JOIN live bought ON bought.model = 'unit' AND bought.id = t.purchase_unit_id

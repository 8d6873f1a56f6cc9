-- uses: crm_objects_by_state, deal_items_by_state, sheet_entries, fx_rate_intervals
-- Licences, subscriptions and the frozen licences, with USD value and term.
WITH agreements AS (
    SELECT mirror_state, 'licence' AS kind, object_id AS item_id,
           if(texts['type'] = 'Legacy', 'Pilot', texts['type']) AS licence_type, dates['start_date'] AS start_date,
           coalesce(dates['expiration_date'], dates['fallback_end_date']) AS end_date,
           nullif(texts['currency'], '') AS currency, numbers['amount'] AS amount,
           licence_type IN ('Platform', 'Sensor', 'Maintenance', 'Care', 'CarePlus', 'Pilot')
               AND texts['exclude_from_arr'] IS NULL AS is_counted
    FROM crm_objects_by_state WHERE object_type = 'licences'
    UNION ALL BY NAME
    SELECT mirror_state, 'subscription' AS kind, deal_id, line_item_id AS item_id, 'Cloud' AS licence_type, sku,
           CASE WHEN k.numbers[2] = floor(k.numbers[2]) THEN k.numbers[2]::INTEGER END AS term_years,
           s.texts[2] AS stage_label, start_date, (start_date + to_years(term_years))::DATE - 1 AS end_date,
           currency, amount, amount > 0 AS is_counted
    FROM deal_items_by_state
    JOIN sheet_entries k ON k.sheet = 'cloud_skus' AND lower(k.texts[1]) = lower(sku)
    JOIN sheet_entries s ON s.sheet = 'deal_stages' AND s.texts[1] = stage_id
    WHERE start_date IS NOT NULL
    UNION ALL BY NAME
    SELECT 'frozen' AS mirror_state, 'licence' AS kind, texts[1] AS item_id, texts[2] AS licence_type,
           texts[3] AS currency, numbers[4] AS amount, dates[5] AS start_date, dates[6] AS end_date, true AS is_counted
    FROM sheet_entries WHERE sheet = 'frozen_licences'
)
SELECT a.*,
       amount * CASE currency WHEN 'USD' THEN 1 WHEN 'EUR' THEN eur_to_usd WHEN 'CHF' THEN chf_to_usd END AS amount_usd,
       (end_date - start_date)::INTEGER AS term_days,
       (date_diff('month', start_date, end_date) + if(day(end_date) < day(start_date), 0, 1))::INTEGER AS term_months,
       CASE WHEN term_days IS NULL THEN 'missing_dates'
            WHEN day(end_date) = day(start_date) THEN 'anniversary_day'
            WHEN day(end_date + 1) = day(start_date) THEN 'anniversary_minus_1_day'
            ELSE 'other' END AS convention
FROM agreements a
LEFT JOIN fx_rate_intervals ON start_date >= rate_date AND start_date < coalesce(valid_until, DATE 'infinity')

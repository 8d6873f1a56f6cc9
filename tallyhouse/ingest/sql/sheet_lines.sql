-- The data lines of all sheets, with every cell read as text, as a number and as a date.
WITH landed AS (
    SELECT * FROM sheet_rows
    WHERE sheet IN ('planning', 'spend', 'members', 'usage', 'aliases', 'teams', 'frozen_licences')
    UNION ALL
    SELECT * FROM setting_rows
    WHERE sheet IN ('fx_rates', 'cloud_skus', 'deal_stages', 'revenue_categories', 'manual_nrr', 'arr_baseline',
                    'merchant_rules')
), tidied AS (
    SELECT sheet, file_no, line_no,
           [nullif(regexp_replace(c, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') FOR c IN cells] AS texts
    FROM landed
    WHERE line_no > CASE sheet WHEN 'planning' THEN 6 WHEN 'spend' THEN 12 ELSE 1 END
)
SELECT *,
       [try_cast(regexp_extract(t, '^-?\d+(\.\d+)?$') AS DOUBLE) FOR t IN texts] AS numbers,
       [try_cast(regexp_extract(t, '^\d{4}-\d\d-\d\d$') AS DATE) FOR t IN texts] AS dates
FROM tidied
WHERE list_count(texts) > 0

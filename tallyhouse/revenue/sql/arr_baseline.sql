-- uses: sheet_entries
SELECT dates[1] AS month_date, texts[2] AS licence_type, numbers[3] AS baseline_usd
FROM sheet_entries
WHERE sheet = 'arr_baseline'

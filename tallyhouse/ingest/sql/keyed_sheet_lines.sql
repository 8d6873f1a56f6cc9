-- uses: sheet_lines
SELECT *,
       CASE WHEN sheet IN ('planning', 'spend', 'teams', 'deal_stages') THEN texts[1]
            WHEN sheet = 'aliases' THEN lower(texts[1] || chr(0) || texts[2])
            WHEN sheet = 'fx_rates' THEN dates[1]::VARCHAR
            WHEN sheet = 'cloud_skus' THEN lower(texts[1])
            WHEN sheet = 'revenue_categories' THEN numbers[1]::VARCHAR
            WHEN sheet = 'arr_baseline' THEN dates[1]::VARCHAR || texts[2]
            ELSE file_no || ':' || line_no
       END AS entry_key
FROM sheet_lines

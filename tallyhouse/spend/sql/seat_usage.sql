-- uses: sheet_entries, email_aliases
SELECT file_no, line_no, coalesce(canonical_email, lower(texts[1])) AS email, lower(texts[1]) AS source_email,
       texts[2] AS product, texts[3] AS model, dates[4] AS period_start, dates[5] AS period_end, numbers[6] AS requests,
       numbers[7] AS prompt_tokens, numbers[8] AS completion_tokens, numbers[9] AS spend_usd
FROM sheet_entries LEFT JOIN email_aliases ON system = 'seats' AND alternate_email = lower(texts[1])
WHERE sheet = 'usage'

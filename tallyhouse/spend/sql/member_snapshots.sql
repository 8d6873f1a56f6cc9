-- uses: sheet_entries, email_aliases
SELECT coalesce(canonical_email, lower(texts[2])) AS email, dates[6] AS export_date, lower(texts[2]) AS source_email,
       coalesce(person, array_to_string([
           upper(word[1]) || word[2:]
           FOR word IN regexp_extract_all(replace(split_part(lower(texts[2]), '@', 1), '.', ' '), '[^ _-]*[ _-]?')
       ], '')) AS display_name,
       texts[1] AS member_name, texts[3] AS role, lower(texts[4]) AS status, lower(texts[5]) AS tier,
       (status = 'active') IS TRUE AS is_active
FROM sheet_entries LEFT JOIN email_aliases ON system = 'seats' AND alternate_email = lower(texts[2])
WHERE sheet = 'members' AND texts[2] IS NOT NULL AND dates[6] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email, export_date ORDER BY file_no DESC, line_no DESC) = 1

-- uses: sheet_entries
SELECT lower(texts[1]) AS system, lower(texts[2]) AS alternate_email, lower(texts[3]) AS canonical_email,
       texts[4] AS person
FROM sheet_entries
WHERE sheet = 'aliases'

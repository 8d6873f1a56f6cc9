-- uses: keyed_sheet_lines
SELECT *
FROM keyed_sheet_lines
WHERE entry_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sheet, entry_key ORDER BY file_no DESC, line_no DESC) = 1

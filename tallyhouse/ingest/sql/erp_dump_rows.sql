-- uses: dump_records
SELECT dumped_at, file_no, line_no, table_name,
       coalesce(array_to_string([c.name || '=' || c.value FOR c IN cells IF c.value IS NOT NULL], '|'), '') AS fields
FROM dump_records

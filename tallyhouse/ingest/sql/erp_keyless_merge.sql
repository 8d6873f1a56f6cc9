-- uses: erp_dump_rows, applied_dumps
SELECT table_name, sha256(fields) AS row_hash, fields, coalesce(next_at, dumped_at) AS synced_at, next_at AS deleted_at
FROM erp_dump_rows
JOIN dump_records USING (dumped_at, file_no, line_no, table_name)
JOIN applied_dumps USING (table_name, dumped_at)
WHERE NOT has_id
QUALIFY row_number() OVER (PARTITION BY table_name, fields ORDER BY dumped_at DESC) = 1

-- uses: erp_dump_split, erp_schema_drift
SELECT table_name, dumped_at, lead(dumped_at) OVER (PARTITION BY table_name ORDER BY dumped_at) AS next_at
FROM erp_dump_split
ANTI JOIN (SELECT * FROM erp_schema_drift WHERE is_blocked) USING (table_name, dumped_at)

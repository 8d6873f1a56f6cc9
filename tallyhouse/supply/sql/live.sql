-- uses: stored_erp_rows
-- The live rows of all ERP tables.
SELECT * FROM stored_erp_rows WHERE deleted_at IS NULL AND company IS DISTINCT FROM 8

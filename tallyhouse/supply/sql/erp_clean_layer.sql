-- uses: stored_erp_rows
SELECT table_name, model, count(*) AS stored_rows, count(deleted_at) AS deleted_rows,
       count(*) FILTER (deleted_at IS NULL AND NOT is_clean) AS excluded_rows,
       count(*) FILTER (is_clean) AS clean_rows, min(id) FILTER (is_clean) AS min_id,
       max(id) FILTER (is_clean) AS max_id
FROM (SELECT *, deleted_at IS NULL AND coalesce(company <> 8, model <> 'transfer_type') AS is_clean
    FROM stored_erp_rows)
GROUP BY ALL

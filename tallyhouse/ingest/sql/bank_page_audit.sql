-- uses: landed_pages, page_records
WITH cursors AS (
    SELECT *, CASE resource_name WHEN 'expenses' THEN 'expense_date' ELSE 'created_at' END AS field,
           try_cast(records[1] ->> field AS TIMESTAMPTZ) AS first_cursor,
           try_cast(records[-1] ->> field AS TIMESTAMPTZ) AS last_cursor,
           len(records) >= try_cast(try_cast(params_json AS JSON) ->> 'limit' AS DOUBLE) AS is_full
    FROM landed_pages
    WHERE is_good AND source_system = 'bank' AND resource_name IN ('transactions', 'expenses')
)
SELECT request_id, len(records)::INTEGER AS record_count,
       (SELECT count(*) FROM page_records r WHERE r.request_id = c.request_id AND is_first)::INTEGER AS new_records,
       first_cursor, last_cursor,
       (is_full AND last_cursor >= lag(last_cursor) OVER (PARTITION BY fetch_no ORDER BY page_number, request_id))
           IS TRUE AS is_stalled,
       (is_full AND first_cursor = last_cursor) IS TRUE AS is_ambiguous,
       (is_full AND page_number >= 100) IS TRUE AS is_over_cap
FROM cursors c

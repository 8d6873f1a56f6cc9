-- uses: dump_lines
SELECT dumped_at, table_name,
       count(*) FILTER (line_no = opened_at) AS block_count,
       count(*) FILTER (line_no > opened_at) AS row_count,
       table_name IN ('ir_attachment', 'mail_message') AS is_skipped,
       CASE WHEN is_skipped
            THEN row_number() OVER (PARTITION BY dumped_at, is_skipped ORDER BY row_count DESC, table_name)
       END::INTEGER AS skip_rank
FROM dump_lines
WHERE opened_at IS NOT NULL
GROUP BY dumped_at, table_name

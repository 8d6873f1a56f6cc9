-- uses: dump_lines
-- Well-formed data lines of kept tables. A noncharacter stands in for an escaped backslash while decoding.
SELECT dumped_at, file_no, line_no, table_name, list_contains(names, 'id') AS has_id,
       list_sort([
           {
               'name': pair[1],
               'value': nullif(pair[2], '\N').replace('\\', chr(65535)).replace('\t', chr(9))
                   .replace('\n', chr(10)).replace('\r', chr(13)).replace(chr(65535), '\')
           }
           FOR pair IN list_zip(names, string_split(line_text, chr(9)))
           IF table_name || '.' || pair[1]
               NOT IN ('res_users.password', 'sale_order.access_token', 'quality_check.picture')
       ]) AS cells
FROM dump_lines
WHERE line_no > opened_at
  AND table_name NOT IN ('ir_attachment', 'mail_message')
  AND len(string_split(line_text, chr(9))) = len(names)

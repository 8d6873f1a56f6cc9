-- Every dump line with the opening line of the block that it lies in, if any.
WITH stretches AS (
    SELECT *,
           count(*) FILTER (line_text = '\.') OVER (PARTITION BY dumped_at, file_no ORDER BY line_no) AS stretch,
           regexp_full_match(line_text, '(?s)COPY .+ \(.*\) FROM stdin;') AS looks_like_opener
    FROM erp_dump
), opened AS (
    SELECT *,
           min(line_no) FILTER (looks_like_opener) OVER so_far AS opened_at,
           replace(arg_min(line_text, line_no) FILTER (looks_like_opener) OVER so_far, '"', '') AS opener
    FROM stretches
    WINDOW so_far AS (PARTITION BY dumped_at, file_no, stretch ORDER BY line_no)
)
SELECT dumped_at, file_no, line_no, line_text, opened_at,
       regexp_extract(opener, '^COPY (?:public\.)?(.+?) \(', 1) AS table_name,
       string_split(regexp_extract(opener, '\((.*)\) FROM stdin;', 1), ', ') AS names
FROM opened

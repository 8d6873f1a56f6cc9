-- One row per request, with its records and whether its fetch succeeded.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*[\[{]') THEN body END AS doc
    FROM api_pages
)
SELECT * EXCLUDE (body, doc),
       doc IS NOT NULL AS is_good,
       CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
            WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_extract(doc, '$.results[*]')
            WHEN json_type(doc, '$.accounts') = 'ARRAY' THEN json_extract(doc, '$.accounts[*]')
            WHEN doc IS NOT NULL THEN [doc::JSON]
       END AS records,
       dense_rank() OVER (ORDER BY run_started_at, attempt, run_id, source_system, run_mode, resource_name) AS fetch_no,
       bool_and(doc IS NOT NULL)
           OVER (PARTITION BY source_system, run_id, attempt, run_mode, run_started_at, resource_name) AS is_successful
FROM checked

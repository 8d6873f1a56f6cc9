-- uses: page_records
SELECT source_system, resource_name, (run_started_at AT TIME ZONE 'UTC')::DATE AS run_date, run_id, attempt,
       count(*) AS record_count, count(DISTINCT record_id) AS distinct_ids, count(*) - count(record_id) AS without_id
FROM page_records
WHERE is_successful AND (is_first OR source_system <> 'bank')
GROUP BY ALL

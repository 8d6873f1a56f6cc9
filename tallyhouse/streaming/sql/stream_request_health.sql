-- uses: landed_pages
SELECT source_system, resource_name, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
           AS hour_start,
       count(*) AS requests, count(*) FILTER (status_code >= 400 OR error_message IS NOT NULL) AS failures,
       count(*) FILTER (status_code = 429) AS throttled, sum(coalesce(retry_count, 0))::BIGINT AS retries,
       max(duration_ms) AS max_duration_ms
FROM landed_pages
GROUP BY ALL

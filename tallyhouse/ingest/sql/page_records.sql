-- uses: landed_pages
WITH listed AS (
    SELECT * EXCLUDE (records), unnest(records) AS record,
           (generate_subscripts(records, 1) - 1)::INTEGER AS record_position
    FROM landed_pages
), ordered AS (
    SELECT *, nullif(record ->> 'id', '') AS record_id,
           row_number() OVER (ORDER BY run_started_at, attempt, run_id, page_number, request_id, record_position)
               AS arrival
    FROM listed
)
SELECT *, record_id IS NULL OR arrival = min(arrival) OVER (PARTITION BY fetch_no, record_id) AS is_first
FROM ordered

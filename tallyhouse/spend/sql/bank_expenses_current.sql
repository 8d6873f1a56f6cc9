-- uses: page_records
WITH expenses AS (
    SELECT *,
           [try_cast(t AS TIMESTAMPTZ)
            FOR t IN json_extract_string(record, ['expense_date', 'submitted_at', 'completed_at'])] AS times,
           [nullif(regexp_replace(t, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
            FOR t IN json_extract_string(
                record, ['$.state', '$.transaction_type', '$.payer', '$.merchant', '$.spent_amount.currency'])] AS tidy
    FROM page_records
    WHERE source_system = 'bank' AND resource_name = 'expenses' AND is_successful AND is_first AND record_id IS NOT NULL
)
SELECT record_id AS expense_id, record ->> 'transaction_id' AS transaction_id, lower(tidy[1]) AS state,
       lower(tidy[2]) AS transaction_type, tidy[3] AS payer, tidy[4] AS merchant, upper(tidy[5]) AS currency,
       (record ->> '$.spent_amount.amount')::DECIMAL(38, 9) AS amount,
       (times[1] AT TIME ZONE 'UTC')::DATE AS expense_date_utc,
       (times[1] AT TIME ZONE 'Europe/Zurich')::DATE AS local_date,
       (times[2] AT TIME ZONE 'Europe/Zurich')::DATE AS submitted_date,
       (times[3] AT TIME ZONE 'Europe/Zurich')::DATE AS completed_date,
       coalesce(json_array_length(record, '$.splits'), 0)::INTEGER AS split_count,
       coalesce(json_array_length(record, '$.receipt_ids'), 0)::INTEGER AS receipt_count,
       record ->> '$.splits[0].category' AS category
FROM expenses
WHERE times[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrival DESC) = 1

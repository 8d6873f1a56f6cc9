-- uses: page_records
WITH accounts AS (
    SELECT *, try_cast(record ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at,
           [nullif(regexp_replace(t, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
            FOR t IN json_extract_string(record, ['name', 'currency', 'state'])] AS tidy
    FROM page_records
    WHERE source_system = 'bank' AND resource_name = 'accounts' AND is_successful AND record_id IS NOT NULL
)
SELECT record_id AS account_id, tidy[1] AS account_name, upper(tidy[2]) AS currency, upper(tidy[3]) AS state,
       (record ->> 'balance')::DECIMAL(38, 9) AS balance, (record ->> 'public')::BOOLEAN AS is_public, updated_at,
       run_id
FROM accounts
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY coalesce(updated_at, try_cast(record ->> 'created_at' AS TIMESTAMPTZ), run_started_at) DESC,
    arrival DESC) = 1

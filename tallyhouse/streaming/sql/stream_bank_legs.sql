-- uses: fetched_legs
SELECT leg_key, coalesce(updated_at, created_at) AS version_at, upper(state) AS state,
       upper(nullif(regexp_replace(currency, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')) AS currency, amount, request_id,
       count(*) OVER (PARTITION BY leg_key) AS times_seen
FROM fetched_legs
QUALIFY row_number() OVER (PARTITION BY leg_key ORDER BY version_at DESC, created_at DESC, arrival DESC,
    leg_index DESC) = 1

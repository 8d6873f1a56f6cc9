-- uses: fetched_legs
WITH newest AS (
    SELECT *, [
        nullif(regexp_replace(t, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
        FOR t IN [account_id, concat(record ->> '$.card.first_name', ' ', record ->> '$.card.last_name'), currency,
                  bill_currency, record ->> '$.merchant.name', leg ->> 'description', counterparty ->> 'description',
                  record ->> 'reference', record ->> 'description']
    ] AS tidy
    FROM fetched_legs
    WHERE is_successful AND is_first
    QUALIFY row_number() OVER (
        PARTITION BY leg_key ORDER BY coalesce(updated_at, created_at) DESC, created_at DESC, arrival DESC,
        leg_index DESC) = 1
)
SELECT leg_key, transaction_id, upper(record ->> 'type') AS transaction_type, upper(state) AS state, created_at,
       (completed_at AT TIME ZONE 'Europe/Zurich')::DATE AS completed_date, tidy[1] AS account_id,
       tidy[2] AS cardholder, list_any_value(tidy[5:]) AS description, upper(tidy[3]) AS currency, amount, fee,
       upper(tidy[4]) AS bill_currency, bill_amount
FROM newest

-- uses: page_records
-- The legs of complete transactions on any good bank page.
WITH listed AS (
    SELECT *, unnest(legs) AS leg, (generate_subscripts(legs, 1) - 1)::INTEGER AS leg_index
    FROM (SELECT *, coalesce(nullif(json_extract(record, '$.legs[*]'), []), ['{}'::JSON]) AS legs FROM page_records)
    WHERE source_system = 'bank' AND resource_name = 'transactions' AND record_id IS NOT NULL
)
SELECT request_id, record_position, leg_index, run_id,
       record_id || ':' || coalesce(
           nullif(leg ->> 'leg_id', ''),
           concat(leg ->> 'account_id', ':', leg ->> 'currency', ':', coalesce(leg ->> 'amount', 'None'), ':',
               leg_index)
       ) AS leg_key,
       record_id AS transaction_id,
       record ->> 'state' AS state,
       try_cast(record ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
       try_cast(record ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at,
       try_cast(record ->> 'completed_at' AS TIMESTAMPTZ) AS completed_at,
       leg ->> 'account_id' AS account_id,
       leg ->> 'currency' AS currency,
       (leg ->> 'amount')::DECIMAL(38, 9) AS amount,
       (leg ->> 'fee')::DECIMAL(38, 9) AS fee,
       (leg ->> 'balance')::DECIMAL(38, 9) AS balance,
       coalesce(nullif((leg ->> 'bill_amount')::DECIMAL(38, 9), 0), (record ->> 'amount')::DECIMAL(38, 9))
           AS bill_amount,
       coalesce(leg ->> 'bill_currency', record ->> 'currency') AS bill_currency,
       coalesce(leg ->> 'counterparty', record ->> 'counterparty') AS counterparty,
       record, leg, arrival, is_first, is_successful
FROM listed
WHERE created_at IS NOT NULL

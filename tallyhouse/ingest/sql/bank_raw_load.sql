-- uses: fetched_legs
SELECT * EXCLUDE (counterparty, record, leg, arrival, is_first, is_successful),
       nullif(counterparty ->> 'id', '') AS counterparty_id
FROM fetched_legs
WHERE is_successful AND is_first

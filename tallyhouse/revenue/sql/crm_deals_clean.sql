-- uses: crm_objects_by_state
SELECT object_id AS deal_id, texts['dealname'] AS deal_name, texts['dealstage'] AS stage_id,
       nullif(texts['currency'], '') AS currency,
       try_cast(regexp_extract(texts['closedate'], '^\d{4}-\d\d-\d\d') AS DATE) AS close_date,
       dates['cloud_start_date'] AS cloud_start_date, numbers['amount'] AS amount
FROM crm_objects_by_state
WHERE mirror_state = 'stored' AND object_type = 'deals'

-- uses: crm_incremental_load
-- Live CRM objects as 'stored' and as 'loaded', with each property read as text, number and date.
WITH bags AS (
    SELECT 'stored' AS mirror_state, object_type, object_id, updated_at, properties_json, deleted_at FROM crm_mirror
    UNION ALL
    SELECT 'loaded', object_type, object_id, updated_at, properties_json, deleted_at FROM crm_incremental_load
), opened AS (
    SELECT *, try_cast(try_cast(properties_json AS JSON) AS MAP(VARCHAR, VARCHAR)) AS texts FROM bags
    WHERE deleted_at IS NULL
)
SELECT *,
       map(map_keys(texts), [
           try_cast(regexp_extract(t, '^[\s\pZ]*(-?\d+(\.\d+)?)[\s\pZ]*$', 1) AS DOUBLE) FOR t IN map_values(texts)
       ]) AS numbers, map(map_keys(texts), [
           try_cast(regexp_extract(t, '^[\s\pZ]*(\d{4}-\d\d-\d\d)[\s\pZ]*$', 1) AS DATE) FOR t IN map_values(texts)
       ]) AS dates
FROM opened

-- uses: crm_records
WITH versions AS (
    SELECT object_type, object_id, updated_at AS changed_at, properties_json, 0 AS arrival FROM crm_mirror
    UNION ALL
    SELECT object_type, object_id, coalesce(updated_at, run_started_at), properties_json, arrival
    FROM crm_records
    WHERE is_successful
    QUALIFY row_number() OVER (
        PARTITION BY object_type, object_id, run_started_at, attempt, run_id ORDER BY updated_at DESC, arrival DESC) = 1
), bags AS (
    SELECT *, try_cast(try_cast(properties_json AS JSON) AS MAP(VARCHAR, VARCHAR)) AS bag FROM versions
), pairs AS (
    SELECT *, lag(bag) OVER (PARTITION BY object_type, object_id ORDER BY arrival) AS earlier FROM bags
)
SELECT object_type, object_id, changed_at, property,
       earlier[property] AS old_value, bag[property] AS new_value
FROM (SELECT *, unnest(list_distinct(map_keys(bag) || map_keys(earlier))) AS property
      FROM pairs WHERE bag IS NOT NULL AND earlier IS NOT NULL)
WHERE old_value IS DISTINCT FROM new_value

-- uses: page_records
WITH links AS (
    SELECT *, unnest(targets) AS link, generate_subscripts(targets, 1) AS link_no
    FROM (SELECT *, json_extract(record, '$.to[*]') AS targets FROM page_records)
    WHERE source_system = 'crm' AND contains(resource_name, '__')
), kinds AS (
    SELECT *, unnest(listed) AS kind, generate_subscripts(listed, 1) AS kind_no
    FROM (SELECT *, coalesce(nullif(json_extract(link, '$.associationTypes[*]'), []), ['{}'::JSON]) AS listed
        FROM links)
)
SELECT split_part(resource_name, '__', 1) AS from_type, record ->> '$.from.id' AS from_id,
       split_part(resource_name, '__', 2) AS to_type, link ->> 'toObjectId' AS to_id,
       kind ->> 'category' AS category, coalesce(kind ->> 'typeId', 'unknown') AS type_id,
       kind ->> 'label' AS edge_label, run_mode, run_started_at, is_successful, (arrival, link_no, kind_no) AS arrival
FROM kinds
WHERE from_id <> '' AND to_id <> ''

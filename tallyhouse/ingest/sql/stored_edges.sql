WITH listed AS (
    SELECT object_type AS from_type, object_id AS from_id, unnest(edges, recursive := true),
           generate_subscripts(edges, 1) AS place
    FROM crm_mirror
)
SELECT *, place = max(place) OVER (PARTITION BY from_type, from_id, to_type, to_id, category, type_id) AS is_last
FROM listed

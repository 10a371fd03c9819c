-- Item titles with their last operation, then a tombstone per deleted item that is gone.
WITH items AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
titles AS (
    SELECT v.resource_id, string_agg(CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END, ' | ' ORDER BY v.position, v.text NULLS FIRST, v.uri NULLS FIRST, v.linked_id NULLS FIRST) AS title
    FROM property_values v
    JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property' AND t.prefix = 'dcterms' AND t.local_name = 'title'
    GROUP BY v.resource_id
),
latest AS (
    SELECT resource_type, resource_id, arg_max(operation, row(created, event_id)) AS op, max(created) AS last_at
    FROM history GROUP BY resource_type, resource_id
),
ops AS (
    SELECT resource_id, CASE op WHEN 'import' THEN 'create' WHEN 'export' THEN 'update' ELSE op END AS operation
    FROM latest
),
deleted AS (
    SELECT resource_id FROM latest
    WHERE resource_type = 'items' AND op = 'delete'
)
SELECT i.resource_id, coalesce(t.title, '') AS title, coalesce(o.operation, '') AS operation, false AS is_tombstone
FROM items i LEFT JOIN titles t USING (resource_id) LEFT JOIN ops o USING (resource_id)
UNION ALL
SELECT resource_id, '', 'delete', true FROM deleted WHERE resource_id NOT IN (SELECT resource_id FROM items)

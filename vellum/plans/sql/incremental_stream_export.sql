-- Items of the history log: titles and last operation of existing ones, tombstones of deleted ones that are gone.
WITH existing AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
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
    SELECT resource_id, arg_max(operation, row(created, event_id)) AS op
    FROM history WHERE resource_type = 'items' GROUP BY resource_id
)
SELECT l.resource_id, coalesce(t.title, '') AS title,
       CASE l.op WHEN 'import' THEN 'create' WHEN 'export' THEN 'update' ELSE l.op END AS operation, false AS tombstone
FROM latest l LEFT JOIN titles t USING (resource_id)
WHERE l.resource_id IN (SELECT resource_id FROM existing)
UNION ALL
SELECT resource_id, '', 'delete', true FROM latest
WHERE op = 'delete' AND resource_id NOT IN (SELECT resource_id FROM existing)

-- Totals of the CSV export of items and of media, tombstones of deleted records included.
WITH sel AS (SELECT resource_id, resource_type FROM resources WHERE resource_type IN ('items', 'media')),
vals AS (SELECT s.resource_type, v.* FROM property_values v JOIN sel s USING (resource_id)),
fields AS (
    SELECT DISTINCT v.resource_type, v.property_id FROM vals v
    JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property'
    WHERE length(v.text) <= 5000
),
rejected AS (
    SELECT v.resource_type, count(DISTINCT v.resource_id) AS n FROM vals v JOIN fields f USING (resource_type, property_id)
    WHERE contains(CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END, ' | ')
    GROUP BY v.resource_type
),
latest AS (
    SELECT resource_type, resource_id, arg_max(operation, row(created, event_id)) AS op
    FROM history GROUP BY resource_type, resource_id
),
stones AS (
    SELECT resource_type, count(*) AS n FROM latest
    WHERE resource_type IN ('items', 'media') AND op = 'delete'
      AND resource_id NOT IN (SELECT resource_id FROM sel)
    GROUP BY resource_type
),
selected AS (SELECT resource_type, count(*) AS n FROM sel GROUP BY resource_type)
SELECT s.resource_type, s.n + coalesce(t.n, 0) AS total, s.n + coalesce(t.n, 0) AS processed,
       s.n + coalesce(t.n, 0) - coalesce(r.n, 0) AS succeeded, coalesce(r.n, 0) AS skipped
FROM selected s LEFT JOIN stones t USING (resource_type) LEFT JOIN rejected r USING (resource_type)

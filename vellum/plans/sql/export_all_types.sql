-- One CSV export over item sets, items and media: type and id first, then every term used by any of them.
WITH sel AS (
    SELECT row_number() OVER (ORDER BY CASE resource_type WHEN 'item_sets' THEN 0 WHEN 'items' THEN 1 ELSE 2 END, resource_id) AS ord,
           resource_type, resource_id
    FROM resources WHERE resource_type IN ('item_sets', 'items', 'media')
),
props AS (
    SELECT t.term_id, t.prefix || ':' || t.local_name AS field,
        CAST(2 + row_number() OVER (ORDER BY t.vocabulary_id, t.term_id) AS INTEGER) AS column_index
    FROM terms t
    WHERE t.kind = 'property'
      AND t.term_id IN (SELECT property_id FROM property_values WHERE resource_id IN (SELECT resource_id FROM sel))
),
vals AS (
    SELECT v.*, p.column_index, CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS r
    FROM property_values v JOIN props p ON p.term_id = v.property_id
    WHERE v.resource_id IN (SELECT resource_id FROM sel)
),
cells AS (
    SELECT resource_id, column_index,
        string_agg(r, ' | ' ORDER BY position, text NULLS FIRST, uri NULLS FIRST, linked_id NULLS FIRST) AS cell
    FROM vals GROUP BY resource_id, column_index
),
accepted AS (SELECT * FROM sel WHERE resource_id NOT IN (SELECT resource_id FROM vals WHERE contains(r, ' | ')))
SELECT ord, resource_id, CAST(1 AS INTEGER) AS column_index, 'resource_type' AS header, resource_type AS cell FROM accepted
UNION ALL
SELECT ord, resource_id, CAST(2 AS INTEGER), 'o:id', CAST(resource_id AS VARCHAR) FROM accepted
UNION ALL
SELECT a.ord, a.resource_id, p.column_index, p.field, coalesce(c.cell, '')
FROM accepted a CROSS JOIN props p LEFT JOIN cells c ON c.resource_id = a.resource_id AND c.column_index = p.column_index

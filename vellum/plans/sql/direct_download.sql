-- Direct download: the CSV export of the 1000 items with the smallest ids.
WITH sel AS (SELECT resource_id FROM resources WHERE resource_type = 'items' ORDER BY resource_id LIMIT 1000),
props AS (
    SELECT t.term_id, t.prefix || ':' || t.local_name AS field,
        CAST(1 + row_number() OVER (ORDER BY t.vocabulary_id, t.term_id) AS INTEGER) AS column_index
    FROM terms t
    WHERE t.kind = 'property'
      AND t.term_id IN (SELECT property_id FROM property_values
                        WHERE resource_id IN (SELECT resource_id FROM sel) AND length(text) <= 5000)
),
vals AS (
    SELECT v.*, p.field, p.column_index, CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS r
    FROM property_values v JOIN props p ON p.term_id = v.property_id
    WHERE v.resource_id IN (SELECT resource_id FROM sel)
),
rejected AS (SELECT DISTINCT resource_id FROM vals WHERE contains(r, ' | ')),
cells AS (
    SELECT resource_id, column_index,
        string_agg(r, ' | ' ORDER BY position, text NULLS FIRST, uri NULLS FIRST, linked_id NULLS FIRST) AS cell
    FROM vals GROUP BY resource_id, column_index
),
accepted AS (SELECT resource_id FROM sel WHERE resource_id NOT IN (SELECT resource_id FROM rejected))
SELECT a.resource_id, CAST(1 AS INTEGER) AS column_index, 'o:id' AS header, CAST(a.resource_id AS VARCHAR) AS cell FROM accepted a
UNION ALL
SELECT a.resource_id, p.column_index, p.field, coalesce(c.cell, '')
FROM accepted a CROSS JOIN props p LEFT JOIN cells c ON c.resource_id = a.resource_id AND c.column_index = p.column_index

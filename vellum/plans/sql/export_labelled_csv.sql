-- CSV export with creator and contributor merged under Person first, and property labels as headers.
WITH items AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
label AS (
    SELECT local_name, upper(substr(label, 1, 1)) || substr(label, 2) AS l FROM terms
    WHERE kind = 'property' AND prefix = 'dcterms'
),
cols AS (
    SELECT * FROM (VALUES (1, 'Person'), (2, 'o:id')) c(column_index, header)
    UNION ALL SELECT 3, l FROM label WHERE local_name = 'title'
    UNION ALL SELECT 4, l FROM label WHERE local_name = 'date'
    UNION ALL SELECT 5, l FROM label WHERE local_name = 'subject'
),
sources(field, column_index, s) AS (VALUES ('creator', 1, 0), ('contributor', 1, 1), ('title', 3, 0), ('date', 4, 0),
                                           ('subject', 5, 0)),
vals AS (
    SELECT v.*, s.column_index, s.s, CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS r
    FROM property_values v
    JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property' AND t.prefix = 'dcterms'
    JOIN sources s ON s.field = t.local_name
    WHERE v.resource_id IN (SELECT resource_id FROM items)
),
cells AS (
    SELECT resource_id, column_index,
        string_agg(r, ' | ' ORDER BY s, position, text NULLS FIRST, uri NULLS FIRST, linked_id NULLS FIRST) AS cell
    FROM vals GROUP BY resource_id, column_index
),
accepted AS (SELECT resource_id FROM items WHERE resource_id NOT IN (SELECT resource_id FROM vals WHERE contains(r, ' | ')))
SELECT a.resource_id, CAST(c.column_index AS INTEGER) AS column_index, c.header,
    CASE WHEN c.column_index = 2 THEN CAST(a.resource_id AS VARCHAR) ELSE coalesce(x.cell, '') END AS cell
FROM accepted a CROSS JOIN cols c LEFT JOIN cells x ON x.resource_id = a.resource_id AND x.column_index = c.column_index

-- Person (creator then contributor) and Topic (subject then coverage) first, then o:id, title and date.
WITH items AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
cols(column_index, header) AS (VALUES (1, 'Person'), (2, 'Topic'), (3, 'o:id'), (4, 'dcterms:title'), (5, 'dcterms:date')),
sources(field, column_index, s) AS (VALUES ('creator', 1, 0), ('contributor', 1, 1), ('subject', 2, 0), ('coverage', 2, 1),
                                           ('title', 4, 0), ('date', 5, 0)),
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
)
SELECT i.resource_id, CAST(c.column_index AS INTEGER) AS column_index, c.header,
    CASE WHEN c.header = 'o:id' THEN CAST(i.resource_id AS VARCHAR) ELSE coalesce(x.cell, '') END AS cell
FROM items i CROSS JOIN cols c LEFT JOIN cells x ON x.resource_id = i.resource_id AND x.column_index = c.column_index

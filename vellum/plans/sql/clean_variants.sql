-- Title kept raw with upper- and lower-case variant columns after it, then creator; values joined by ' | '.
WITH sel AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
fields AS (SELECT term_id, 'dcterms:' || local_name AS field FROM terms
    WHERE kind = 'property' AND prefix = 'dcterms' AND local_name IN ('title', 'creator')),
cols AS (SELECT * FROM (VALUES ('dcterms:title', 2, 'dcterms:title', 0), ('dcterms:title', 3, 'dcterms:title [Upper]', 1),
                         ('dcterms:title', 4, 'dcterms:title [Lower]', 2), ('dcterms:creator', 5, 'dcterms:creator', 0))
        t(field, column_index, header, recipe)),
v AS (
    SELECT v.*, f.field, CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS r
    FROM property_values v JOIN fields f ON f.term_id = v.property_id
    WHERE v.resource_id IN (SELECT resource_id FROM sel)
),
c AS (
    SELECT v.*, k.column_index, k.header, CASE k.recipe WHEN 1 THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE upper(replace(r, 'ß', 'SS')) END WHEN 2 THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE lower(replace(r, 'İ', 'i' || chr(775))) END ELSE r END AS cleaned
    FROM v JOIN cols k ON k.field = v.field
),
cells AS (
    SELECT resource_id, column_index,
        string_agg(coalesce(cleaned, ''), ' | ' ORDER BY position, text NULLS FIRST, uri NULLS FIRST, linked_id NULLS FIRST) AS cell
    FROM c GROUP BY resource_id, column_index
),
accepted AS (SELECT resource_id FROM sel )
SELECT a.resource_id, CAST(1 AS INTEGER) AS column_index, 'o:id' AS header, CAST(a.resource_id AS VARCHAR) AS cell FROM accepted a
UNION ALL
SELECT a.resource_id, CAST(k.column_index AS INTEGER), k.header, coalesce(x.cell, '')
FROM accepted a CROSS JOIN cols k LEFT JOIN cells x ON x.resource_id = a.resource_id AND x.column_index = k.column_index

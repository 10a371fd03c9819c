-- First value of six Dublin Core fields of every item, '' when the item has none.
WITH items AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
fields AS (
    SELECT prefix || ':' || local_name AS field, term_id FROM terms
    WHERE kind = 'property' AND prefix = 'dcterms' AND local_name IN ('title', 'creator', 'subject', 'date', 'publisher', 'rights')
),
ranked AS (
    SELECT v.resource_id, f.field,
        CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS r,
        row_number() OVER (PARTITION BY v.resource_id, f.field ORDER BY v.position, v.text NULLS FIRST, v.uri NULLS FIRST,
                           v.linked_id NULLS FIRST, v.datatype NULLS FIRST, v.lang NULLS FIRST, v.is_public NULLS FIRST) AS k
    FROM property_values v JOIN fields f ON f.term_id = v.property_id
    WHERE v.resource_id IN (SELECT resource_id FROM items)
)
SELECT i.resource_id, f.field, coalesce(c.r, '') AS cell
FROM items i CROSS JOIN fields f LEFT JOIN ranked c ON c.resource_id = i.resource_id AND c.field = f.field AND c.k = 1

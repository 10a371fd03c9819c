-- Six Dublin Core fields of every item as ordered lists of non-empty values; empty fields omitted.
WITH fields AS (
    SELECT prefix || ':' || local_name AS field, term_id FROM terms
    WHERE kind = 'property' AND prefix = 'dcterms' AND local_name IN ('title', 'creator', 'subject', 'date', 'publisher', 'rights')
),
r AS (
    SELECT v.*, f.field,
        CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS rendered
    FROM property_values v JOIN fields f ON f.term_id = v.property_id
    WHERE v.resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
)
SELECT resource_id, field,
    list(rendered ORDER BY position, text NULLS FIRST, uri NULLS FIRST, linked_id NULLS FIRST,
         datatype NULLS FIRST, lang NULLS FIRST, is_public NULLS FIRST) AS vals
FROM r WHERE rendered <> ''
GROUP BY resource_id, field

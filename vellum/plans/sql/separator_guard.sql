-- Items rejected because a value of one of six Dublin Core fields contains ' | ', with the first such field.
WITH items AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
fields AS (
    SELECT prefix || ':' || local_name AS field, term_id,
        CASE local_name WHEN 'title' THEN 1 WHEN 'creator' THEN 2 WHEN 'subject' THEN 3 WHEN 'date' THEN 4
                        WHEN 'publisher' THEN 5 ELSE 6 END AS k
    FROM terms
    WHERE kind = 'property' AND prefix = 'dcterms' AND local_name IN ('title', 'creator', 'subject', 'date', 'publisher', 'rights')
),
bad AS (
    SELECT v.resource_id, arg_min(f.field, f.k) AS first_field
    FROM property_values v JOIN fields f ON f.term_id = v.property_id
    WHERE v.resource_id IN (SELECT resource_id FROM items)
      AND contains(CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END, ' | ')
    GROUP BY v.resource_id
)
SELECT i.resource_id, b.resource_id IS NULL AS accepted, b.first_field
FROM items i LEFT JOIN bad b USING (resource_id)

-- Plain-text export of every item: each non-empty field's name, its tab-indented values, then '--'.
WITH sel AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
props AS (
    SELECT t.term_id, t.prefix || ':' || t.local_name AS field,
        1 + row_number() OVER (ORDER BY t.vocabulary_id, t.term_id) AS k
    FROM terms t
    WHERE t.kind = 'property'
      AND t.term_id IN (SELECT property_id FROM property_values
                        WHERE resource_id IN (SELECT resource_id FROM sel) AND length(text) <= 5000)
),
vals AS (
    SELECT v.resource_id, p.field, p.k, v.position, v.text, v.uri, v.linked_id, CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS r
    FROM property_values v JOIN props p ON p.term_id = v.property_id
    WHERE v.resource_id IN (SELECT resource_id FROM sel)
    UNION ALL
    SELECT resource_id, 'o:id', 1, 1, NULL, NULL, NULL, CAST(resource_id AS VARCHAR) FROM sel
),
fields AS (
    SELECT resource_id, k, field || chr(10) ||
        string_agg(chr(9) || r || chr(10), '' ORDER BY position, text NULLS FIRST, uri NULLS FIRST, linked_id NULLS FIRST) AS part
    FROM vals WHERE r <> '' GROUP BY resource_id, k, field
)
SELECT resource_id, string_agg(part, '' ORDER BY k) || '--' || chr(10) || chr(10) AS block
FROM fields GROUP BY resource_id

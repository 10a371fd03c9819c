-- JSON table export of every item: non-empty rendered values per field, numbered in value order.
WITH sel AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
props AS (
    SELECT t.term_id, t.prefix || ':' || t.local_name AS field FROM terms t
    WHERE t.kind = 'property'
      AND t.term_id IN (SELECT property_id FROM property_values
                        WHERE resource_id IN (SELECT resource_id FROM sel) AND length(text) <= 5000)
),
vals AS (
    SELECT v.*, p.field, CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS r
    FROM property_values v JOIN props p ON p.term_id = v.property_id
    WHERE v.resource_id IN (SELECT resource_id FROM sel)
)
SELECT resource_id, 'o:id' AS field, CAST(1 AS INTEGER) AS value_index, CAST(resource_id AS VARCHAR) AS value FROM sel
UNION ALL
SELECT resource_id, field,
    CAST(row_number() OVER (PARTITION BY resource_id, field ORDER BY position, text NULLS FIRST, uri NULLS FIRST,
        linked_id NULLS FIRST, datatype NULLS FIRST, lang NULLS FIRST, is_public NULLS FIRST) AS INTEGER),
    r
FROM vals WHERE r <> ''

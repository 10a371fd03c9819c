-- CSV export with one column per value of every used term; records with ' | ' in a value rejected.
WITH sel AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
fields AS (SELECT term_id, prefix || ':' || local_name AS field, row_number() OVER (ORDER BY vocabulary_id, term_id) AS ord
    FROM terms
    WHERE kind = 'property'
      AND term_id IN (SELECT property_id FROM property_values WHERE resource_id IN (SELECT resource_id FROM sel))),
widths AS (
    SELECT property_id, max(n) AS w FROM (
        SELECT resource_id, property_id, count(*) AS n FROM property_values
        WHERE resource_id IN (SELECT resource_id FROM sel) GROUP BY ALL)
    GROUP BY property_id
),
layout AS (
    SELECT f.term_id, f.field, f.ord, coalesce(w.w, 1) AS w,
        2 + coalesce(sum(coalesce(w.w, 1)) OVER (ORDER BY f.ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
    FROM fields f LEFT JOIN widths w ON w.property_id = f.term_id
),
vals AS (
    SELECT v.resource_id, v.property_id, CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS r,
        row_number() OVER (PARTITION BY v.resource_id, v.property_id ORDER BY v.position, v.text NULLS FIRST, v.uri NULLS FIRST, v.linked_id NULLS FIRST,
                           v.datatype NULLS FIRST, v.lang NULLS FIRST, v.is_public NULLS FIRST) AS i
    FROM property_values v
    WHERE v.resource_id IN (SELECT resource_id FROM sel) AND v.property_id IN (SELECT term_id FROM fields)
),
accepted AS (
    SELECT resource_id FROM sel WHERE resource_id NOT IN (SELECT resource_id FROM vals WHERE contains(r, ' | '))
),
slots AS (SELECT term_id, field, start, unnest(range(1, w + 1)) AS i FROM layout)
SELECT a.resource_id, CAST(1 AS INTEGER) AS column_index, 'o:id' AS header, CAST(a.resource_id AS VARCHAR) AS cell FROM accepted a
UNION ALL
SELECT a.resource_id, CAST(s.start + s.i - 1 AS INTEGER), s.field, coalesce(v.r, '')
FROM accepted a CROSS JOIN slots s
LEFT JOIN vals v ON v.resource_id = a.resource_id AND v.property_id = s.term_id AND v.i = s.i

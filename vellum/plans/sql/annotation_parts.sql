-- First value of every term used by an annotation's bodies and targets.
WITH parts AS (
    SELECT DISTINCT group_id AS annotation_id, resource_id AS part_id, label AS role
    FROM memberships WHERE kind = 'annotation_part' AND label IN ('body', 'target')
),
ranked AS (
    SELECT v.resource_id AS part_id, v.property_id,
        CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS value,
        row_number() OVER (PARTITION BY v.resource_id, v.property_id
                           ORDER BY v.position, v.text NULLS FIRST, v.uri NULLS FIRST, v.linked_id NULLS FIRST,
                                    v.datatype NULLS FIRST, v.lang NULLS FIRST, v.is_public NULLS FIRST) AS k
    FROM property_values v
    WHERE v.resource_id IN (SELECT part_id FROM parts)
),
firsts AS (SELECT part_id, property_id, value FROM ranked WHERE k = 1)
SELECT p.annotation_id,
    CASE p.role WHEN 'body' THEN 'oa:hasBody' ELSE 'oa:hasTarget' END || '/' || t.prefix || ':' || t.local_name AS field,
    p.part_id, f.value
FROM parts p JOIN firsts f USING (part_id) JOIN terms t ON t.term_id = f.property_id AND t.kind = 'property'

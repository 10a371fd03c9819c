-- CSV export with every used term split by language, datatype and visibility; separator rejects dropped.
WITH sel AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
fields AS (SELECT term_id, prefix || ':' || local_name AS field, row_number() OVER (ORDER BY vocabulary_id, term_id) AS ord
    FROM terms
    WHERE kind = 'property'
      AND term_id IN (SELECT property_id FROM property_values WHERE resource_id IN (SELECT resource_id FROM sel))),
v AS (
    SELECT v.*, coalesce(v.lang, '') AS fl, v.datatype AS fd, NOT v.is_public AS fp, CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS r
    FROM property_values v
    WHERE v.resource_id IN (SELECT resource_id FROM sel) AND v.property_id IN (SELECT term_id FROM fields)
),
per_record AS (
    SELECT resource_id, property_id, fl, fd, fp, count(*) AS n, min(position) AS pos FROM v GROUP BY ALL
),
combos AS (
    SELECT property_id, fl, fd, fp, max(n) AS w, min(row(resource_id, pos)) AS seen FROM per_record GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY seen, fl, fd, fp) AS fs FROM combos
),
groups AS (
    SELECT f.term_id, f.field, f.ord, r.fl, r.fd, r.fp, coalesce(r.fs, 1) AS fs,
        1 AS w,
        f.field || CASE WHEN r.fs IS NULL THEN '' ELSE CASE WHEN r.fl <> '' THEN ' @' || r.fl ELSE '' END || ' ^^' || r.fd || CASE WHEN r.fp THEN ' [private]' ELSE '' END END AS base
    FROM fields f LEFT JOIN ranked r ON r.property_id = f.term_id
),
layout AS (
    SELECT *, 2 + coalesce(sum(w) OVER (ORDER BY ord, fs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
    FROM groups
),
slots AS (SELECT *, unnest(range(1, w + 1)) AS i FROM layout),
vals AS (
    SELECT resource_id, property_id, fl, fd, fp, r,
        row_number() OVER (PARTITION BY resource_id, property_id, fl, fd, fp ORDER BY position, text NULLS FIRST, uri NULLS FIRST, linked_id NULLS FIRST, datatype NULLS FIRST, lang NULLS FIRST, is_public NULLS FIRST) AS i
    FROM v
),
cells AS (
    SELECT resource_id, property_id, fl, fd, fp, string_agg(r, ' | ' ORDER BY i) AS cell FROM vals GROUP BY ALL
),
accepted AS (SELECT resource_id FROM sel WHERE resource_id NOT IN (SELECT resource_id FROM v WHERE contains(r, ' | ')))
SELECT a.resource_id, CAST(1 AS INTEGER) AS column_index, 'o:id' AS header, CAST(a.resource_id AS VARCHAR) AS cell FROM accepted a
UNION ALL
SELECT a.resource_id, CAST(s.start + s.i - 1 AS INTEGER),
    s.base || CASE WHEN s.w > 1 THEN ' [' || s.i || ']' ELSE '' END,
    coalesce(c.cell, '')
FROM accepted a CROSS JOIN slots s
LEFT JOIN cells c ON c.resource_id = a.resource_id AND c.property_id = s.term_id
    AND c.fl IS NOT DISTINCT FROM s.fl AND c.fd IS NOT DISTINCT FROM s.fd AND c.fp IS NOT DISTINCT FROM s.fp

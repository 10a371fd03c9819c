-- CSV export with dates as years, languages recoded to labels, and Upper and Plain variants of the title.
WITH sel AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
fields AS (SELECT t.term_id, t.prefix || ':' || t.local_name AS field,
        row_number() OVER (ORDER BY t.vocabulary_id, t.term_id) AS ord
    FROM terms t
    WHERE t.kind = 'property'
      AND t.term_id IN (SELECT property_id FROM property_values
                        WHERE resource_id IN (SELECT resource_id FROM sel) AND length(text) <= 5000)),
cols AS (SELECT field, 1 + row_number() OVER (ORDER BY ord, recipe) AS column_index, header, recipe FROM (
        SELECT field, ord, field AS header,
            CASE field WHEN 'dcterms:date' THEN 3 WHEN 'dcterms:language' THEN 4 ELSE 0 END AS recipe FROM fields
        UNION ALL SELECT field, ord, 'dcterms:title [Upper]', 1 FROM fields WHERE field = 'dcterms:title'
        UNION ALL SELECT field, ord, 'dcterms:title [Plain]', 2 FROM fields WHERE field = 'dcterms:title')),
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
    SELECT v.*, k.column_index, k.header, CASE k.recipe WHEN 1 THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE upper(replace(r, 'ß', 'SS')) END WHEN 2 THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE nfc_normalize(strip_accents(regexp_replace(r, '(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)', '', 'g'))) END WHEN 3 THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE CASE WHEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_extract(r,
        '^[ \t\n\r\x0b\f]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) AS BIGINT), 0) <> 0 THEN CAST(coalesce(TRY_CAST(trunc(TRY_CAST(regexp_extract(r,
        '^[ \t\n\r\x0b\f]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) AS BIGINT), 0) AS VARCHAR) END END WHEN 4 THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE coalesce((SELECT arg_min(label, position) FROM code_tables
        WHERE table_id = 1 AND lower(strip_accents(lower(code))) = lower(strip_accents(lower(trim(regexp_replace(r, '(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)', '', 'g'), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)))))
          AND trim(regexp_replace(r, '(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)', '', 'g'), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) <> ''), '') END ELSE r END AS cleaned
    FROM v JOIN cols k ON k.field = v.field
),
cells AS (
    SELECT resource_id, column_index,
        string_agg(coalesce(cleaned, ''), ' | ' ORDER BY position, text NULLS FIRST, uri NULLS FIRST, linked_id NULLS FIRST) AS cell
    FROM c GROUP BY resource_id, column_index
),
accepted AS (SELECT resource_id FROM sel WHERE resource_id NOT IN (SELECT resource_id FROM c WHERE contains(cleaned, ' | ')))
SELECT a.resource_id, CAST(1 AS INTEGER) AS column_index, 'o:id' AS header, CAST(a.resource_id AS VARCHAR) AS cell FROM accepted a
UNION ALL
SELECT a.resource_id, CAST(k.column_index AS INTEGER), k.header, coalesce(x.cell, '')
FROM accepted a CROSS JOIN cols k LEFT JOIN cells x ON x.resource_id = a.resource_id AND x.column_index = k.column_index

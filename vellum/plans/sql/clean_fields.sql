-- Saved recipes applied to the rendered values of five item fields.
-- title: strip tags, upper-case first character; date: year; language: code table 1 to labels, ignoring case and accents;
-- subject: lower case, no diacritics, cut to 20 characters, then '…'; description: escaped, cut to 100 characters.
WITH fields AS (
    SELECT term_id, local_name FROM terms
    WHERE kind = 'property' AND prefix = 'dcterms' AND local_name IN ('title', 'date', 'language', 'subject', 'description')
),
v AS (
    SELECT v.resource_id, 'dcterms:' || f.local_name AS field, f.local_name, v.position, CASE
            WHEN v.datatype LIKE 'resource%' THEN coalesce(CAST(v.linked_id AS VARCHAR), '')
            WHEN v.datatype = 'uri' THEN trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                                         ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            ELSE coalesce(v.text, '') END AS r
    FROM property_values v JOIN fields f ON f.term_id = v.property_id
    WHERE v.resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
)
SELECT resource_id, field, position, r AS value,
    CASE local_name
        WHEN 'title' THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE upper(replace(substr(regexp_replace(r, '(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)', '', 'g'), 1, 1), 'ß', 'SS')) || substr(regexp_replace(r, '(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)', '', 'g'), 2) END
        WHEN 'date' THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE CASE WHEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_extract(r,
        '^[ \t\n\r\x0b\f]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) AS BIGINT), 0) <> 0 THEN CAST(coalesce(TRY_CAST(trunc(TRY_CAST(regexp_extract(r,
        '^[ \t\n\r\x0b\f]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) AS BIGINT), 0) AS VARCHAR) END END
        WHEN 'language' THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE coalesce((SELECT arg_min(label, position) FROM code_tables
        WHERE table_id = 1 AND lower(strip_accents(lower(code))) = lower(strip_accents(lower(trim(regexp_replace(r, '(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)', '', 'g'), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)))))
          AND trim(regexp_replace(r, '(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)', '', 'g'), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) <> ''), '') END
        WHEN 'subject' THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE substr(nfc_normalize(strip_accents(lower(replace(r, 'İ', 'i' || chr(775))))), 1, 20) || '…' END
        WHEN 'description' THEN CASE WHEN r IS NULL OR r = '' THEN r ELSE substr(replace(replace(replace(replace(replace(r, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;'), 1, 100) END
    END AS cleaned
FROM v

-- Each value rendered as text by its datatype.
SELECT resource_id, property_id, position, datatype,
    CASE
        WHEN datatype LIKE 'resource%' THEN coalesce(CAST(linked_id AS VARCHAR), '')
        WHEN datatype = 'uri' OR datatype LIKE 'valuesuggest:%' THEN
            trim(coalesce(uri, '') || ' ' || trim(coalesce(text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                 ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
        WHEN datatype IN ('xsd:integer', 'integer') THEN CAST(coalesce(TRY_CAST(trunc(TRY_CAST(regexp_extract(text,
            '^[ \t\n\r\x0b\f]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) AS BIGINT), 0) AS VARCHAR)
        WHEN datatype IN ('xsd:boolean', 'boolean') THEN
            CASE WHEN text IS NULL OR text IN ('', '0') THEN 'false' ELSE 'true' END
        ELSE coalesce(text, '')
    END AS rendered
FROM property_values

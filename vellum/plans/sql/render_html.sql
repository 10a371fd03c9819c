-- Every value as HTML: html unchanged, URI anchors, link anchors to the record, the rest escaped.
WITH v AS (
    SELECT v.*, r.resource_id IS NOT NULL AS found, r.title AS target_title,
        trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS l,
        CASE
            WHEN v.datatype LIKE 'valuesuggest:%' THEN
                trim(coalesce(v.uri, '') || ' ' || trim(coalesce(v.text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
                     ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))
            WHEN v.datatype IN ('xsd:integer', 'integer') THEN CAST(coalesce(TRY_CAST(trunc(TRY_CAST(regexp_extract(v.text,
                '^[ \t\n\r\x0b\f]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) AS BIGINT), 0) AS VARCHAR)
            WHEN v.datatype IN ('xsd:boolean', 'boolean') THEN
                CASE WHEN v.text IS NULL OR v.text IN ('', '0') THEN 'false' ELSE 'true' END
            ELSE coalesce(v.text, '')
        END AS typed
    FROM property_values v LEFT JOIN resources r ON v.datatype LIKE 'resource%' AND r.resource_id = v.linked_id
)
SELECT resource_id, position,
    CASE
        WHEN datatype = 'html' THEN coalesce(text, '')
        WHEN datatype = 'uri' THEN '<a href="'
            || replace(replace(replace(replace(replace(coalesce(uri, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;')
            || '">'
            || replace(replace(replace(replace(replace(CASE WHEN l <> '' THEN l ELSE coalesce(uri, '') END, '&', '&amp;'), '<', '&lt;'),
                       '>', '&gt;'), '"', '&quot;'), '''', '&#039;')
            || '</a>'
        WHEN datatype LIKE 'resource%' THEN CASE WHEN found THEN
            '<a href="https://collections.example.org/admin/item/' || CAST(linked_id AS VARCHAR) || '">'
            || replace(replace(replace(replace(replace(coalesce(target_title, '[#' || CAST(linked_id AS VARCHAR) || ']'), '&', '&amp;'),
                       '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;')
            || '</a>' ELSE '' END
        ELSE replace(replace(replace(replace(replace(typed, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;')
    END AS html
FROM v

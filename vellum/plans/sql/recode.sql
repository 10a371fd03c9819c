-- Text values recoded from language codes to labels (code table 1), ignoring case and accents.
WITH lookup AS (
    SELECT lower(strip_accents(lower(code))) AS k, arg_min(label, position) AS label
    FROM code_tables WHERE table_id = 1 GROUP BY 1
),
v AS (
    SELECT resource_id, position, text,
        lower(strip_accents(lower(trim(regexp_replace(text, '(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)', '', 'g'), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))))) AS k
    FROM property_values WHERE text IS NOT NULL
)
SELECT v.resource_id, v.position, v.text AS value,
    CASE WHEN v.text = '' THEN '' ELSE coalesce(l.label, '') END AS recoded
FROM v LEFT JOIN lookup l ON l.k = v.k AND v.k <> ''

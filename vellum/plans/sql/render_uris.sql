-- URI values in the five forms: uri, label, label_uri, uri_label and an HTML anchor.
WITH u AS (
    SELECT resource_id, position, coalesce(uri, '') AS u,
           trim(coalesce(text, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) AS l
    FROM property_values WHERE datatype = 'uri'
),
e AS (
    SELECT *,
        replace(replace(replace(replace(replace(u, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS eu,
        replace(replace(replace(replace(replace(CASE WHEN l <> '' THEN l ELSE u END, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                '"', '&quot;'), '''', '&#039;') AS es
    FROM u
)
SELECT resource_id, position, 'uri' AS form, u AS rendered FROM e
UNION ALL SELECT resource_id, position, 'label', l FROM e
UNION ALL SELECT resource_id, position, 'label_uri', CASE WHEN l <> '' THEN l ELSE u END FROM e
UNION ALL SELECT resource_id, position, 'uri_label',
    trim(u || ' ' || l, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)) FROM e
UNION ALL SELECT resource_id, position, 'html', '<a href="' || eu || '">' || es || '</a>' FROM e

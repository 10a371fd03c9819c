-- Literal and html values escaped, tag-stripped, or escaped then stripped.
WITH v AS (SELECT resource_id, position, text FROM property_values WHERE datatype IN ('literal', 'html'))
SELECT resource_id, position, 'escape' AS option,
    CASE WHEN text IS NULL OR text = '' THEN text ELSE replace(replace(replace(replace(replace(text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') END AS cleaned FROM v
UNION ALL
SELECT resource_id, position, 'strip_tags', CASE WHEN text IS NULL OR text = '' THEN text ELSE regexp_replace(text, '(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)', '', 'g') END FROM v
UNION ALL
SELECT resource_id, position, 'escape,strip_tags',
    CASE WHEN text IS NULL OR text = '' THEN text ELSE regexp_replace(replace(replace(replace(replace(replace(text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;'), '(?s)<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)', '', 'g') END FROM v

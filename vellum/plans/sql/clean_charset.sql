-- Text values with every run of characters other than letters, digits and '-' turned into one space; alphabetic also drops digits.
WITH v AS (SELECT resource_id, position, text FROM property_values WHERE text IS NOT NULL)
SELECT resource_id, position, 'alphanumeric' AS option,
    CASE WHEN text = '' THEN text ELSE regexp_replace(text, '[^\p{L}\p{N}-]+', ' ', 'g') END AS cleaned FROM v
UNION ALL
SELECT resource_id, position, 'alphabetic',
    CASE WHEN text = '' THEN text ELSE regexp_replace(regexp_replace(text, '[^\p{L}\p{N}-]+', ' ', 'g'), '\p{N}+', '', 'g') END FROM v

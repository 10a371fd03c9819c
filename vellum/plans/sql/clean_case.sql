-- Text values lower-cased, upper-cased, with an upper-case first character, and lower-cased then so.
-- Case follows the full Unicode mappings, in which ß upper-cases to SS and İ lower-cases to i with a dot above.
WITH v AS (SELECT resource_id, position, text FROM property_values WHERE text IS NOT NULL)
SELECT resource_id, position, 'lower' AS option, CASE WHEN text = '' THEN text ELSE lower(replace(text, 'İ', 'i' || chr(775))) END AS cleaned FROM v
UNION ALL
SELECT resource_id, position, 'upper', CASE WHEN text = '' THEN text ELSE upper(replace(text, 'ß', 'SS')) END FROM v
UNION ALL
SELECT resource_id, position, 'ucfirst', CASE WHEN text = '' THEN text ELSE upper(replace(substr(text, 1, 1), 'ß', 'SS')) || substr(text, 2) END FROM v
UNION ALL
SELECT resource_id, position, 'lower,ucfirst', CASE WHEN text = '' THEN text ELSE upper(replace(substr(lower(replace(text, 'İ', 'i' || chr(775))), 1, 1), 'ß', 'SS')) || substr(lower(replace(text, 'İ', 'i' || chr(775))), 2) END FROM v

-- Language tags of items' values per term, grouped by their primary language in lower case.
WITH v AS (
    SELECT v.property_id, v.lang, lower(regexp_extract(trim(v.lang), '^([A-Za-z]+)', 1)) AS language
    FROM property_values v
    WHERE v.resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items') AND v.lang IS NOT NULL
)
SELECT t.prefix || ':' || t.local_name AS term, language, list(DISTINCT lang ORDER BY lang) AS tags, count(*) AS n_values
FROM v JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property'
WHERE language <> ''
GROUP BY t.prefix, t.local_name, language

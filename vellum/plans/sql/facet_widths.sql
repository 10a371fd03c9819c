-- Widest record per term and (language, datatype, visibility), ranked by first occurrence.
WITH v AS (
    SELECT resource_id, property_id, position, coalesce(lang, '') AS lang, datatype, NOT is_public AS private
    FROM property_values
    WHERE resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
),
per_record AS (
    SELECT resource_id, property_id, lang, datatype, private, count(*) AS n, min(position) AS pos
    FROM v GROUP BY ALL
),
combos AS (
    SELECT property_id, lang, datatype, private, max(n) AS width, min(row(resource_id, pos)) AS seen
    FROM per_record GROUP BY property_id, lang, datatype, private
)
SELECT t.prefix || ':' || t.local_name AS term, c.lang, c.datatype, c.private, c.width,
    CAST(row_number() OVER (PARTITION BY c.property_id ORDER BY c.seen, c.lang, c.datatype, c.private) AS INTEGER) AS first_seen
FROM combos c JOIN terms t ON t.term_id = c.property_id AND t.kind = 'property'

-- Exact duplicate value rows of items per term: all values, and the rows beyond the first copy.
WITH groups AS (
    SELECT property_id, count(*) AS n
    FROM property_values
    WHERE resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
    GROUP BY resource_id, property_id, position, datatype, text, uri, linked_id, lang, is_public
)
SELECT t.prefix || ':' || t.local_name AS term, sum(n)::BIGINT AS n_values, sum(n - 1)::BIGINT AS n_copies
FROM groups g JOIN terms t ON t.term_id = g.property_id AND t.kind = 'property'
GROUP BY t.prefix, t.local_name

-- Largest number of values any item has per term.
SELECT t.prefix || ':' || t.local_name AS term, max(n) AS width
FROM (
    SELECT resource_id, property_id, count(*) AS n FROM property_values
    WHERE resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
    GROUP BY resource_id, property_id
) c JOIN terms t ON t.term_id = c.property_id AND t.kind = 'property'
GROUP BY t.prefix, t.local_name

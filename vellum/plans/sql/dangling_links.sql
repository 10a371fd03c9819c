-- Link values of items per term and how many point at no record (a null target counts as dangling).
SELECT t.prefix || ':' || t.local_name AS term, count(*) AS n_links,
       count(*) FILTER (WHERE v.linked_id IS NULL OR v.linked_id NOT IN (SELECT resource_id FROM resources)) AS n_dangling
FROM property_values v JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property'
WHERE v.datatype LIKE 'resource%'
  AND v.resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
GROUP BY t.prefix, t.local_name

-- Values of at least 1000 characters per term on items, most first.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, t.prefix || ':' || t.local_name) AS INTEGER) AS rank,
       t.prefix || ':' || t.local_name AS term, count(*) AS long_values
FROM property_values v JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property'
WHERE v.resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items') AND length(v.text) >= 1000
GROUP BY t.prefix, t.local_name

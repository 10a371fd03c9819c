-- Every value of every item as stored, numbered per record and term in value order.
SELECT v.resource_id, t.prefix || ':' || t.local_name AS term,
    CAST(row_number() OVER (PARTITION BY v.resource_id, v.property_id
        ORDER BY v.position, v.text NULLS FIRST, v.uri NULLS FIRST, v.linked_id NULLS FIRST,
                 v.datatype NULLS FIRST, v.lang NULLS FIRST, v.is_public NULLS FIRST) AS INTEGER) AS value_index,
    v.datatype, v.text, v.uri, v.linked_id, v.lang
FROM property_values v JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property'
WHERE v.resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')

-- Every value of every record with its record type and term name.
SELECT v.resource_id, r.resource_type, t.prefix || ':' || t.local_name AS term, v.position, v.datatype, v.text,
       v.uri, v.linked_id, v.lang, v.is_public
FROM property_values v
JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property'
JOIN resources r ON r.resource_id = v.resource_id

-- First dcterms:title of each item's media, in media order; media without a title are skipped.
WITH ranked AS (
    SELECT v.resource_id, coalesce(v.uri, CAST(v.linked_id AS VARCHAR), v.text) AS value,
        row_number() OVER (PARTITION BY v.resource_id
                           ORDER BY v.position, v.text NULLS FIRST, v.uri NULLS FIRST, v.linked_id NULLS FIRST) AS k
    FROM property_values v
    JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property' AND t.prefix = 'dcterms' AND t.local_name = 'title'
),
firsts AS (SELECT resource_id, value FROM ranked WHERE k = 1),
rel AS (
    SELECT m.item_id AS resource_id, m.media_id AS related_id, m.position, f.value
    FROM media m JOIN firsts f ON f.resource_id = m.media_id
    WHERE m.item_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items') AND f.value IS NOT NULL
)
SELECT resource_id, CAST(row_number() OVER (PARTITION BY resource_id ORDER BY position, related_id) AS INTEGER) AS rel_index,
       related_id, value
FROM rel

-- Default field list of an item export: fixed fields, then terms with a text of at most 5000 characters.
WITH fixed(k, field) AS (VALUES (1, 'o:id'), (2, 'url'), (3, 'o:resource_template'), (4, 'o:resource_class'), (5, 'o:owner'),
    (6, 'o:is_public'), (7, 'o:item_set/o:id'), (8, 'o:item_set/dcterms:title'), (9, 'o:media/o:id'), (10, 'o:media/file')),
props AS (
    SELECT 10 + row_number() OVER (ORDER BY vocabulary_id, term_id) AS k, prefix || ':' || local_name AS field
    FROM terms
    WHERE kind = 'property'
      AND term_id IN (SELECT property_id FROM property_values
                      WHERE resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
                        AND length(text) <= 5000)
)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS ord, field FROM (SELECT * FROM fixed UNION ALL SELECT * FROM props)

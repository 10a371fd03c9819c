-- Terms with a non-null text of at most 1000 characters on an item (the looser of max_500 and max_1000).
SELECT CAST(row_number() OVER (ORDER BY t.vocabulary_id, t.term_id) AS INTEGER) AS ord, t.term_id,
       t.prefix || ':' || t.local_name AS term
FROM terms t
WHERE t.kind = 'property'
  AND t.term_id IN (SELECT property_id FROM property_values
                    WHERE resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
                      AND length(text) <= 1000)

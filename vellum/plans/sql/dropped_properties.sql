-- Terms used by items that the default 5000-character bound leaves out of the field list.
WITH items AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
used AS (
    SELECT t.term_id, t.vocabulary_id, t.prefix || ':' || t.local_name AS term FROM terms t
    WHERE t.kind = 'property'
      AND t.term_id IN (SELECT property_id FROM property_values WHERE resource_id IN (SELECT resource_id FROM items))
),
kept AS (
    SELECT DISTINCT property_id FROM property_values
    WHERE resource_id IN (SELECT resource_id FROM items) AND length(text) <= 5000
)
SELECT CAST(row_number() OVER (ORDER BY vocabulary_id, term_id) AS INTEGER) AS ord, term
FROM used WHERE term_id NOT IN (SELECT property_id FROM kept)

-- Headers of every property term in template mode, with the custom label Author for dcterms:creator.
WITH alt AS (
    SELECT property_id, arg_min(alternate_label, template_id) AS alt
    FROM template_properties WHERE alternate_label IS NOT NULL GROUP BY property_id
),
looked AS (
    SELECT t.prefix || ':' || t.local_name AS term, coalesce(a.alt, t.label) AS l
    FROM terms t LEFT JOIN alt a ON a.property_id = t.term_id
    WHERE t.kind = 'property'
)
SELECT term,
    CASE WHEN term = 'dcterms:creator' THEN 'Author'
         ELSE coalesce(upper(substr(l, 1, 1)) || substr(l, 2), term) END AS header
FROM looked

-- Links rendered as id, identifier, identifier_id, title, url and url_title; dangling links are ''.
WITH links AS (
    SELECT resource_id, position, linked_id FROM property_values WHERE datatype LIKE 'resource%'
),
ranked_ident AS (
    SELECT v.resource_id, v.text AS identifier,
        row_number() OVER (PARTITION BY v.resource_id
                           ORDER BY v.position, v.text NULLS FIRST, v.uri NULLS FIRST, v.linked_id NULLS FIRST) AS k
    FROM property_values v
    JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property' AND t.prefix = 'dcterms' AND t.local_name = 'identifier'
),
ident AS (SELECT resource_id, identifier FROM ranked_ident WHERE k = 1),
j AS (
    SELECT l.*, r.resource_id IS NOT NULL AS found, r.title, coalesce(i.identifier, '') AS ident,
           CAST(l.linked_id AS VARCHAR) AS lid,
           'https://collections.example.org/admin/item/' || CAST(l.linked_id AS VARCHAR) AS url
    FROM links l LEFT JOIN resources r ON r.resource_id = l.linked_id LEFT JOIN ident i ON i.resource_id = l.linked_id
),
forms AS (
    SELECT resource_id, position, linked_id, found, 'id' AS form, lid AS rendered FROM j
    UNION ALL SELECT resource_id, position, linked_id, found, 'identifier', ident FROM j
    UNION ALL SELECT resource_id, position, linked_id, found, 'identifier_id', CASE WHEN ident <> '' THEN ident ELSE lid END FROM j
    UNION ALL SELECT resource_id, position, linked_id, found, 'title', coalesce(title, '[#' || lid || ']') FROM j
    UNION ALL SELECT resource_id, position, linked_id, found, 'url', url FROM j
    UNION ALL SELECT resource_id, position, linked_id, found, 'url_title',
        url || CASE WHEN title IS NOT NULL THEN ' ' || title ELSE '' END FROM j
)
SELECT resource_id, position, linked_id, form, CASE WHEN found THEN rendered ELSE '' END AS rendered FROM forms

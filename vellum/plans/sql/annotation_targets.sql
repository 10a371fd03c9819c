-- Distinct records each annotation targets, with their first title, in order of first appearance.
WITH targets AS (
    SELECT DISTINCT group_id AS annotation_id, resource_id AS part_id
    FROM memberships WHERE kind = 'annotation_part' AND label = 'target'
),
sources AS (
    SELECT DISTINCT group_id AS part_id, resource_id AS target_id, position
    FROM memberships WHERE kind = 'annotation_source'
),
seen AS (
    SELECT t.annotation_id, s.target_id, min(row(t.part_id, s.position, s.target_id)) AS first_seen
    FROM targets t JOIN sources s USING (part_id)
    GROUP BY t.annotation_id, s.target_id
),
ranked_titles AS (
    SELECT v.resource_id, coalesce(v.uri, CAST(v.linked_id AS VARCHAR), v.text) AS title,
        row_number() OVER (PARTITION BY v.resource_id
                           ORDER BY v.position, v.text NULLS FIRST, v.uri NULLS FIRST, v.linked_id NULLS FIRST) AS k
    FROM property_values v
    JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property' AND t.prefix = 'dcterms' AND t.local_name = 'title'
),
titles AS (SELECT resource_id, title FROM ranked_titles WHERE k = 1)
SELECT s.annotation_id, CAST(row_number() OVER (PARTITION BY s.annotation_id ORDER BY s.first_seen) AS INTEGER) AS ord,
       s.target_id, ti.title
FROM seen s LEFT JOIN titles ti ON ti.resource_id = s.target_id

-- Four record types, each with its default columns: system fields, property terms, then annotation parts.
WITH types(resource_type, segment) AS (VALUES ('item_sets', 'item-set'), ('items', 'item'), ('media', 'media'), ('annotations', 'annotation')),
sel AS (SELECT r.*, t.segment FROM resources r JOIN types t USING (resource_type)),
system(resource_type, n, header) AS (
    SELECT resource_type, n, header FROM types, (VALUES (1, 'o:id'), (2, 'url'), (3, 'o:resource_template'), (4, 'o:resource_class'),
        (5, 'o:owner'), (6, 'o:is_public')) AS common(n, header)
    UNION ALL VALUES ('item_sets', 7, 'o:is_open'), ('items', 7, 'o:item_set/o:id'), ('items', 8, 'o:item_set/dcterms:title'),
        ('items', 9, 'o:media/o:id'), ('items', 10, 'o:media/file'), ('media', 7, 'o:item/o:id'), ('media', 8, 'o:item/dcterms:identifier'),
        ('media', 9, 'o:item/dcterms:title'), ('annotations', 7, 'o:resource/o:id'), ('annotations', 8, 'o:resource/dcterms:identifier'),
        ('annotations', 9, 'o:resource/dcterms:title')),
props AS (
    SELECT DISTINCT s.resource_type, t.vocabulary_id, t.term_id, t.prefix || ':' || t.local_name AS header
    FROM property_values v JOIN sel s USING (resource_id) JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property'
    WHERE length(v.text) <= 5000),
parts AS (
    SELECT DISTINCT group_id AS annotation_id, resource_id AS part_id, label AS role
    FROM memberships WHERE kind = 'annotation_part' AND label IN ('body', 'target')),
blanks AS (SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11) AS b),
vals AS (
    SELECT v.*, CASE WHEN datatype LIKE 'resource%' THEN coalesce(CAST(linked_id AS VARCHAR), '')
            WHEN datatype = 'uri' THEN trim(coalesce(uri, '') || ' ' || trim(coalesce(text, ''), b), b) ELSE coalesce(text, '') END AS r,
        coalesce(uri, CAST(linked_id AS VARCHAR), text) AS first_form,
        row_number() OVER (PARTITION BY resource_id, property_id ORDER BY position, text NULLS FIRST, uri NULLS FIRST,
            linked_id NULLS FIRST, datatype NULLS FIRST, lang NULLS FIRST, is_public NULLS FIRST) AS k
    FROM property_values v, blanks),
firsts AS (
    SELECT v.resource_id, t.local_name AS term, v.first_form AS value FROM vals v JOIN terms t ON t.term_id = v.property_id
    WHERE v.k = 1 AND t.kind = 'property' AND t.prefix = 'dcterms' AND t.local_name IN ('title', 'identifier')),
part_values AS (
    SELECT p.annotation_id, p.part_id, CASE role WHEN 'body' THEN 'oa:hasBody/' ELSE 'oa:hasTarget/' END || t.prefix || ':' || t.local_name AS header,
        role, t.vocabulary_id, t.term_id, v.r
    FROM parts p JOIN vals v ON v.resource_id = p.part_id AND v.k = 1 JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property'),
columns AS (
    SELECT resource_type, header, CAST(row_number() OVER (PARTITION BY resource_type ORDER BY block, n, m) AS INTEGER) AS column_index FROM (
        SELECT resource_type, header, 0 AS block, n, 0 AS m FROM system
        UNION ALL SELECT resource_type, header, 1, vocabulary_id, term_id FROM props
        UNION ALL SELECT DISTINCT 'annotations', header, CASE role WHEN 'body' THEN 2 ELSE 3 END, vocabulary_id, term_id FROM part_values)),
sets AS (SELECT DISTINCT resource_id, group_id FROM memberships WHERE kind = 'item_set'),
sources AS (
    SELECT p.annotation_id, s.resource_id AS target_id, min(row(p.part_id, s.position, s.resource_id)) AS seen
    FROM parts p JOIN memberships s ON s.kind = 'annotation_source' AND s.group_id = p.part_id
    WHERE p.role = 'target' GROUP BY ALL),
targets AS (SELECT *, row_number() OVER (PARTITION BY annotation_id ORDER BY seen) AS n FROM sources),
cells(resource_id, header, a, b, text, uri, linked_id, r) AS (
    SELECT resource_id, 'o:id', 0, 0, NULL, NULL, NULL, CAST(resource_id AS VARCHAR) FROM sel
    UNION ALL SELECT resource_id, 'url', 0, 0, NULL, NULL, NULL, 'https://catalog.example.org/admin/' || segment || '/' || resource_id FROM sel
    UNION ALL SELECT s.resource_id, 'o:resource_template', 0, 0, NULL, NULL, NULL, t.l FROM sel s
        JOIN (SELECT template_id, min(template_label) AS l FROM template_properties GROUP BY 1) t USING (template_id)
    UNION ALL SELECT s.resource_id, 'o:resource_class', 0, 0, NULL, NULL, NULL, t.prefix || ':' || t.local_name FROM sel s JOIN terms t ON t.term_id = s.class_id
    UNION ALL SELECT s.resource_id, 'o:owner', 0, 0, NULL, NULL, NULL, u.email FROM sel s JOIN users u ON u.user_id = s.owner_id
    UNION ALL SELECT resource_id, 'o:is_public', 0, 0, NULL, NULL, NULL, CAST(is_public AS VARCHAR) FROM sel
    UNION ALL SELECT resource_id, 'o:is_open', 0, 0, NULL, NULL, NULL, CAST(coalesce(is_open, false) AS VARCHAR) FROM sel
    UNION ALL SELECT m.resource_id, 'o:item_set/o:id', m.group_id, 0, NULL, NULL, NULL, CAST(m.group_id AS VARCHAR) FROM sets m
        JOIN resources r ON r.resource_id = m.group_id AND r.resource_type = 'item_sets'
    UNION ALL SELECT m.resource_id, 'o:item_set/dcterms:title', m.group_id, 0, NULL, NULL, NULL, f.value FROM sets m
        JOIN firsts f ON f.resource_id = m.group_id AND f.term = 'title'
    UNION ALL SELECT item_id, 'o:media/o:id', position, media_id, NULL, NULL, NULL, CAST(media_id AS VARCHAR) FROM media
    UNION ALL SELECT item_id, 'o:media/file', position, media_id, NULL, NULL, NULL,
        'https://catalog.example.org/files/original/' || storage_id || '.' || extension FROM media
        WHERE has_original AND storage_id <> '' AND extension <> ''
    UNION ALL SELECT media_id, 'o:item/o:id', 0, 0, NULL, NULL, NULL, CAST(item_id AS VARCHAR) FROM media
    UNION ALL SELECT m.media_id, 'o:item/dcterms:' || f.term, 0, 0, NULL, NULL, NULL, f.value FROM media m JOIN firsts f ON f.resource_id = m.item_id
    UNION ALL SELECT annotation_id, 'o:resource/o:id', n, 0, NULL, NULL, NULL, CAST(target_id AS VARCHAR) FROM targets
    UNION ALL SELECT t.annotation_id, 'o:resource/dcterms:' || f.term, min(t.n), 0, NULL, NULL, NULL, f.value
        FROM targets t JOIN firsts f ON f.resource_id = t.target_id GROUP BY t.annotation_id, f.term, f.value
    UNION ALL SELECT v.resource_id, p.header, v.position, 0, v.text, v.uri, v.linked_id, v.r FROM vals v JOIN sel s USING (resource_id)
        JOIN props p ON p.term_id = v.property_id AND p.resource_type = s.resource_type
    UNION ALL SELECT annotation_id, header, part_id, 0, NULL, NULL, NULL, r FROM part_values),
used AS (SELECT s.resource_type, k.column_index, c.* FROM cells c JOIN sel s USING (resource_id)
    JOIN columns k ON k.resource_type = s.resource_type AND k.header = c.header WHERE c.r IS NOT NULL),
joined AS (
    SELECT resource_id, column_index, string_agg(r, ' | ' ORDER BY a, b, text NULLS FIRST, uri NULLS FIRST, linked_id NULLS FIRST) AS cell
    FROM used GROUP BY ALL)
SELECT s.resource_type, s.resource_id, k.column_index, k.header, coalesce(j.cell, '') AS cell
FROM sel s JOIN columns k USING (resource_type) LEFT JOIN joined j ON j.resource_id = s.resource_id AND j.column_index = k.column_index
WHERE s.resource_id NOT IN (SELECT resource_id FROM used WHERE contains(r, ' | '))

-- The portal's saved recipe over all items: columns with sources, link and URI formats of their own.
WITH sel AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
headers(column_index, header) AS (VALUES (1, 'Identifier'), (2, 'Creator'), (3, 'Publisher'), (4, 'Date'), (5, 'Kind'),
    (6, 'Cover'), (7, 'Sources'), (8, 'Tags'), (9, 'dcterms:subject')),
sources(field, column_index) AS (VALUES ('identifier', 1), ('creator', 2), ('publisher', 3), ('date', 4), ('type', 5), ('subject', 9)),
blanks AS (SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11) AS b),
vals AS (
    SELECT v.*, s.field, s.column_index, v.datatype LIKE 'resource%' AS is_link, r.resource_id IS NOT NULL AS found, r.title,
        CAST(v.linked_id AS VARCHAR) AS lid, trim(coalesce(v.text, ''), b) AS label
    FROM property_values v
    JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property' AND t.prefix = 'dcterms'
    JOIN sources s ON s.field = t.local_name
    LEFT JOIN resources r ON r.resource_id = v.linked_id, blanks
    WHERE v.resource_id IN (SELECT resource_id FROM sel)
),
plain AS (
    SELECT v.*, CASE
        WHEN is_link AND NOT found THEN ''
        WHEN is_link AND field = 'creator' THEN coalesce(title, '[#' || lid || ']')
        WHEN is_link AND field = 'publisher' THEN 'https://catalog.example.org/s/my-site/item/' || lid
            || CASE WHEN title <> '' THEN ' ' || title ELSE '' END
        WHEN is_link THEN lid
        WHEN datatype = 'uri' AND field = 'type' THEN CASE WHEN label <> '' THEN label ELSE coalesce(uri, '') END
        WHEN datatype = 'uri' THEN trim(coalesce(uri, '') || ' ' || label, b)
        ELSE coalesce(text, '') END AS r
    FROM vals v, blanks
),
cleaned AS (
    SELECT resource_id, column_index, 1 AS source, position, text, uri, linked_id, CASE WHEN field = 'date' THEN
        coalesce(CAST(nullif(TRY_CAST(trunc(TRY_CAST(regexp_extract(r,
        '^[ \t\n\r\x0b\f]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) AS BIGINT), 0) AS VARCHAR), '')
        ELSE r END AS r
    FROM plain
    UNION ALL
    SELECT resource_id, 1, 2, 1, NULL, NULL, NULL, CAST(resource_id AS VARCHAR) FROM sel
    UNION ALL
    SELECT r.resource_id, 6, 1, 1, NULL, NULL, NULL, coalesce(
        'https://catalog.example.org/files/asset/' || a.storage_id || '.' || a.extension,
        CASE WHEN m.has_thumbnails AND m.storage_id <> '' THEN 'https://catalog.example.org/files/square/' || m.storage_id || '.jpg' END, '')
    FROM resources r LEFT JOIN assets a ON a.asset_id = r.thumbnail_id
    LEFT JOIN (SELECT item_id, arg_min(media_id, row(position, media_id)) AS first_id FROM media GROUP BY item_id) f ON f.item_id = r.resource_id
    LEFT JOIN media m ON m.media_id = coalesce(r.primary_media_id, f.first_id)
    WHERE r.resource_type = 'items'
    UNION ALL
    SELECT item_id, 7, 1, row_number() OVER (PARTITION BY item_id ORDER BY position, media_id), NULL, NULL, NULL, source
    FROM media WHERE source <> ''
    UNION ALL
    SELECT resource_id, 8, 1, row_number() OVER (PARTITION BY resource_id ORDER BY pl[1], group_id), NULL, NULL, NULL, coalesce(pl[2], '')
    FROM (SELECT resource_id, group_id, min(row(position, label)) AS pl FROM memberships WHERE kind = 'tag' GROUP BY resource_id, group_id)
),
cells AS (
    SELECT resource_id, column_index, string_agg(r, ' | ' ORDER BY source, position, text NULLS FIRST, uri NULLS FIRST,
        linked_id NULLS FIRST, r) AS cell
    FROM cleaned GROUP BY ALL
)
SELECT s.resource_id, CAST(h.column_index AS INTEGER) AS column_index, h.header, coalesce(c.cell, '') AS cell
FROM sel s CROSS JOIN headers h LEFT JOIN cells c ON c.resource_id = s.resource_id AND c.column_index = h.column_index
WHERE s.resource_id NOT IN (SELECT resource_id FROM cleaned WHERE contains(r, ' | '))

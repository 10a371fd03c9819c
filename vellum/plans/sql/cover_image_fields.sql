-- Cover of each record: its asset, else its primary (or first) media when it has a usable file.
WITH asset_cover AS (
    SELECT r.resource_id, 'asset' AS source, a.asset_id AS cover_id,
        'https://collections.example.org/files/asset/' || a.storage_id || '.' || a.extension AS u
    FROM resources r JOIN assets a ON a.asset_id = r.thumbnail_id
),
first_media AS (
    SELECT item_id, arg_min(media_id, row(position, media_id)) AS media_id FROM media GROUP BY item_id
),
primary_media AS (
    SELECT r.resource_id, coalesce(r.primary_media_id, f.media_id) AS media_id
    FROM resources r LEFT JOIN first_media f ON f.item_id = r.resource_id
    WHERE r.resource_id NOT IN (SELECT resource_id FROM asset_cover)
),
media_cover AS (
    SELECT p.resource_id, 'media' AS source, m.media_id AS cover_id,
        CASE WHEN m.has_original THEN 'https://collections.example.org/files/original/' || m.storage_id || '.' || m.extension ELSE '' END AS o,
        CASE WHEN m.has_thumbnails THEN 'https://collections.example.org/files/large/' || m.storage_id || '.jpg' ELSE '' END AS l,
        CASE WHEN m.has_thumbnails THEN 'https://collections.example.org/files/medium/' || m.storage_id || '.jpg' ELSE '' END AS md,
        CASE WHEN m.has_thumbnails THEN 'https://collections.example.org/files/square/' || m.storage_id || '.jpg' ELSE '' END AS s
    FROM primary_media p JOIN media m ON m.media_id = p.media_id
    WHERE (m.has_thumbnails OR m.has_original) AND m.storage_id <> ''
)
SELECT resource_id, source, cover_id, u AS original_url, u AS large_url, u AS medium_url, u AS square_url FROM asset_cover
UNION ALL
SELECT resource_id, source, cover_id, o, l, md, s FROM media_cover

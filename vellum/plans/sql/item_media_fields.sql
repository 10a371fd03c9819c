-- Per item with media: media ids, original file URLs, their file names and sources, in media order.
WITH m AS (
    SELECT item_id AS resource_id, media_id, position,
        CASE WHEN has_original AND storage_id <> '' AND extension <> ''
             THEN 'https://collections.example.org/files/original/' || storage_id || '.' || extension END AS file,
        CASE WHEN source <> '' THEN source END AS src
    FROM media
    WHERE item_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
)
SELECT resource_id,
    list(media_id ORDER BY position, media_id) AS media_ids,
    list_filter(list(file ORDER BY position, media_id), lambda x: x IS NOT NULL) AS files,
    list_transform(list_filter(list(file ORDER BY position, media_id), lambda x: x IS NOT NULL),
                   lambda x: split_part(x, '/', -1)) AS filenames,
    list_filter(list(src ORDER BY position, media_id), lambda x: x IS NOT NULL) AS sources
FROM m GROUP BY resource_id

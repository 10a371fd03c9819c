-- Original files of all items' media, one row per distinct path, ranked by storage id then path.
WITH m AS (
    SELECT * FROM media
    WHERE item_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
      AND has_original AND storage_id <> '' AND extension <> ''
),
paths AS (
    SELECT 'original/' || storage_id || '.' || extension AS path, min(storage_id) AS sid, min(media_id) AS media_id
    FROM m GROUP BY 1
)
SELECT row_number() OVER (ORDER BY sid, path) AS rank, path, media_id FROM paths

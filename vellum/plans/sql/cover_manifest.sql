-- One cover file per item for size large: its asset, else its media thumbnails; greatest path wins.
WITH items AS (SELECT resource_id FROM resources WHERE resource_type = 'items'),
a AS (
    SELECT r.resource_id, 'asset/' || a.storage_id || '.' || a.extension AS path
    FROM resources r JOIN assets a ON a.asset_id = r.thumbnail_id
    WHERE r.resource_type = 'items'
),
m AS (
    SELECT item_id AS resource_id, 'large/' || storage_id || '.jpg' AS path
    FROM media
    WHERE has_thumbnails AND storage_id <> '' AND extension <> ''
      AND item_id IN (SELECT resource_id FROM items)
      AND item_id NOT IN (SELECT resource_id FROM a)
)
SELECT resource_id, max(path) AS path FROM (SELECT * FROM a UNION ALL SELECT * FROM m) GROUP BY resource_id

-- Thumbnail assets attached to items, one row per distinct path with the smallest citing item.
WITH a AS (
    SELECT r.resource_id, a.storage_id, 'asset/' || a.storage_id || '.' || a.extension AS path
    FROM resources r JOIN assets a ON a.asset_id = r.thumbnail_id
    WHERE r.resource_type = 'items'
),
paths AS (SELECT path, min(storage_id) AS sid, min(resource_id) AS resource_id FROM a GROUP BY path)
SELECT row_number() OVER (ORDER BY sid, path) AS rank, path, resource_id FROM paths

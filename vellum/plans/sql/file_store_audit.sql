WITH usable AS (
  SELECT * FROM media WHERE storage_id <> '' AND extension <> ''
),
named AS (
  SELECT 'original/' || storage_id || '.' || extension AS path, media_id AS id FROM usable WHERE has_original
  UNION ALL
  SELECT folder || '/' || storage_id || '.jpg', media_id
  FROM usable, (VALUES ('large'), ('medium'), ('square')) AS sizes(folder) WHERE has_thumbnails
  UNION ALL
  SELECT 'asset/' || storage_id || '.' || extension, asset_id FROM assets
),
names AS (
  SELECT path, min(id) AS named_by FROM named GROUP BY path
)
SELECT coalesce(n.path, f.path) AS path,
  CASE WHEN n.path IS NULL THEN 'orphan' WHEN f.path IS NULL THEN 'missing' ELSE 'unreadable' END AS problem,
  n.named_by
FROM names n FULL JOIN stored_files f ON n.path = f.path
WHERE n.path IS NULL OR f.path IS NULL OR f.content IS NULL

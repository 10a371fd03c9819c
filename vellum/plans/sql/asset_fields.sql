-- The thumbnail asset attached to each record.
SELECT r.resource_id, a.asset_id,
    'https://collections.example.org/files/asset/' || a.storage_id || '.' || a.extension AS asset_url,
    a.storage_id || '.' || a.extension AS filename
FROM resources r JOIN assets a ON a.asset_id = r.thumbnail_id

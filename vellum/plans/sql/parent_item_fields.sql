-- The item of every media record and whether that item exists.
SELECT m.media_id, m.item_id, r.resource_id IS NOT NULL AS item_exists
FROM media m LEFT JOIN (SELECT resource_id FROM resources WHERE resource_type = 'items') r ON r.resource_id = m.item_id

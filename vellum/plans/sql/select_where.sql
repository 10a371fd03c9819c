-- Items with a file media, created after 2016-01-01 and last changed before 2024-06-30 (to the second).
SELECT resource_id FROM resources
WHERE resource_type = 'items'
  AND date_trunc('second', created) > TIMESTAMPTZ '2016-01-01 00:00:00+00'
  AND date_trunc('second', coalesce(modified, created)) < TIMESTAMPTZ '2024-06-30 00:00:00+00'
  AND resource_id IN (SELECT item_id FROM media)
  AND resource_id IN (SELECT item_id FROM media WHERE renderer = 'file')

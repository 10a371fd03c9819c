-- Existing item sets each item belongs to, ascending.
SELECT m.resource_id, list(DISTINCT m.group_id ORDER BY m.group_id) AS set_ids
FROM memberships m
WHERE m.kind = 'item_set'
  AND m.group_id IN (SELECT resource_id FROM resources WHERE resource_type = 'item_sets')
  AND m.resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
GROUP BY m.resource_id

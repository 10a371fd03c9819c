-- Items of item set 21.
SELECT resource_id FROM resources
WHERE resource_type = 'items'
  AND resource_id IN (SELECT resource_id FROM memberships WHERE kind = 'item_set' AND group_id = 21)

-- Item sets, then items, then media, each by id.
SELECT row_number() OVER (ORDER BY CASE resource_type WHEN 'item_sets' THEN 0 WHEN 'items' THEN 1 ELSE 2 END, resource_id) AS ord,
       resource_type, resource_id
FROM resources WHERE resource_type IN ('item_sets', 'items', 'media')

-- Id, admin URL, type label and flags of every record.
SELECT resource_id,
    CASE resource_type
        WHEN 'items' THEN 'https://collections.example.org/admin/item/' || resource_id
        WHEN 'item_sets' THEN 'https://collections.example.org/admin/item-set/' || resource_id
        WHEN 'media' THEN 'https://collections.example.org/admin/media/' || resource_id
        WHEN 'annotations' THEN 'https://collections.example.org/admin/annotation/' || resource_id
    END AS url,
    CASE resource_type WHEN 'items' THEN 'Item' WHEN 'item_sets' THEN 'Item set' WHEN 'media' THEN 'Media'
        WHEN 'annotations' THEN 'Annotation' END AS type_label,
    CASE WHEN is_public THEN 'true' ELSE 'false' END AS is_public,
    CASE WHEN resource_type = 'item_sets' THEN CASE WHEN is_open THEN 'true' ELSE 'false' END END AS is_open
FROM resources

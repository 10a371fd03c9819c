-- Numbered list of every item: index, URL and title.
SELECT row_number() OVER (ORDER BY resource_id) AS idx, resource_id,
    CAST(row_number() OVER (ORDER BY resource_id) AS VARCHAR) || '. https://collections.example.org/item/'
    || CAST(resource_id AS VARCHAR) || ': ' || coalesce(title, '[#' || CAST(resource_id AS VARCHAR) || ']')
    || chr(10) || '--' || chr(10) || chr(10) AS line
FROM resources WHERE resource_type = 'items'

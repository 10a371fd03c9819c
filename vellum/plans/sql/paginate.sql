-- Third page of 25 items by id.
SELECT rank, resource_id FROM (
    SELECT row_number() OVER (ORDER BY resource_id) AS rank, resource_id FROM resources WHERE resource_type = 'items'
) WHERE rank BETWEEN 51 AND 75

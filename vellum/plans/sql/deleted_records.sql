-- Items with a delete event after 2018-01-01 whose latest event overall is still a delete.
WITH h AS (SELECT * FROM history WHERE resource_type = 'items'),
candidates AS (
    SELECT DISTINCT resource_type, resource_id FROM h
    WHERE operation = 'delete' AND created > TIMESTAMPTZ '2018-01-01 00:00:00+00'
),
latest AS (
    SELECT resource_type, resource_id, arg_max(operation, row(created, event_id)) AS op, max(created) AS last_at
    FROM h GROUP BY resource_type, resource_id
)
SELECT l.resource_type, l.resource_id, l.last_at AS deleted_at
FROM latest l JOIN candidates USING (resource_type, resource_id)
WHERE l.op = 'delete'

-- Current operation of every record in the history log, deletions flagged.
WITH latest AS (
    SELECT resource_type, resource_id, arg_max(operation, row(created, event_id)) AS op, max(created) AS last_at
    FROM history GROUP BY resource_type, resource_id
)
SELECT resource_type, resource_id,
       CASE op WHEN 'import' THEN 'create' WHEN 'export' THEN 'update' ELSE op END AS operation,
       op = 'delete' AS deleted, last_at AS last_event
FROM latest

-- Latest event per record by (created, event_id); import reads create, export reads update.
SELECT resource_type, resource_id,
       CASE op WHEN 'import' THEN 'create' WHEN 'export' THEN 'update' ELSE op END AS operation
FROM (
    SELECT resource_type, resource_id, arg_max(operation, row(created, event_id)) AS op
    FROM history
    GROUP BY resource_type, resource_id
)

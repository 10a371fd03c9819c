WITH pairs AS (
  SELECT exporter_id, owner_id, max(run_id) FILTER (status = 'completed') AS last_run
  FROM runs WHERE exporter_id IS NOT NULL AND owner_id IS NOT NULL GROUP BY ALL
),
bounds AS (
  SELECT p.*, r.started AS last_started FROM pairs p LEFT JOIN runs r ON r.run_id = p.last_run
),
latest AS (
  SELECT resource_id, arg_max({'operation': operation, 'created': created}, {'created': created, 'event': event_id}) AS e
  FROM history WHERE resource_type = 'items' GROUP BY resource_id
),
counted AS (
  SELECT b.*,
    (SELECT count(*) FROM resources r WHERE resource_type = 'items'
       AND (b.last_started IS NULL OR coalesce(r.modified, r.created) > b.last_started)) AS changed,
    (SELECT count(*) FROM latest l WHERE l.e.operation = 'delete'
       AND (b.last_started IS NULL OR l.e.created > b.last_started)) AS deleted
  FROM bounds b
)
SELECT exporter_id, owner_id, last_run, last_started, changed, deleted, changed + deleted > 0 AS stale FROM counted

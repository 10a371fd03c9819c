-- Items changed after the start of the last completed run (highest run id) of exporter 1, owner 1.
WITH bound AS (
    SELECT max_by(started, run_id) AS started
    FROM runs
    WHERE exporter_id = 1 AND owner_id = 1 AND status = 'completed'
)
SELECT r.resource_id
FROM resources r, bound b
WHERE r.resource_type = 'items'
  AND (b.started IS NULL OR coalesce(r.modified, r.created) > b.started)

-- Saved selections (by user, then saved position) read as one id request list.
WITH req AS (
    SELECT row_number() OVER (ORDER BY group_id, position, resource_id) AS req_pos, CAST(resource_id AS VARCHAR) AS raw
    FROM memberships WHERE kind = 'selection'
),
ids AS (
    SELECT req_pos, coalesce(TRY_CAST(trunc(TRY_CAST(regexp_extract(raw,
        '^[ \t\n\r\x0b\f]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) AS BIGINT), 0) AS resource_id
    FROM req
),
firsts AS (SELECT resource_id, min(req_pos) AS req_pos FROM ids WHERE resource_id <> 0 GROUP BY resource_id)
SELECT CAST(row_number() OVER (ORDER BY f.req_pos) AS INTEGER) AS ord, f.resource_id,
       f.resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items') AS found
FROM firsts f

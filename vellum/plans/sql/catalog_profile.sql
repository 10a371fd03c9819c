-- Per term used by items: counts, widest record, text lengths, long values and default membership.
WITH v AS (
    SELECT resource_id, property_id, length(text) AS len FROM property_values
    WHERE resource_id IN (SELECT resource_id FROM resources WHERE resource_type = 'items')
),
per_record AS (SELECT resource_id, property_id, count(*) AS n FROM v GROUP BY ALL),
widths AS (SELECT property_id, max(n) AS width FROM per_record GROUP BY property_id)
SELECT t.prefix || ':' || t.local_name AS term, count(*) AS n_values, count(DISTINCT v.resource_id) AS n_records,
    w.width, CAST(min(len) AS INTEGER) AS min_len, CAST(max(len) AS INTEGER) AS max_len,
    count(*) FILTER (WHERE len >= 1000) AS n_long,
    coalesce(min(len) <= 5000, false) AS in_default
FROM v JOIN widths w USING (property_id) JOIN terms t ON t.term_id = v.property_id AND t.kind = 'property'
GROUP BY t.prefix, t.local_name, w.width

-- Template label, class term and owner of every record, '' when absent.
WITH templates AS (SELECT template_id, min(template_label) AS label FROM template_properties GROUP BY template_id)
SELECT r.resource_id,
    coalesce(tp.label, '') AS template,
    coalesce(t.prefix || ':' || t.local_name, '') AS class,
    coalesce(u.email, '') AS owner_email,
    coalesce(CAST(r.owner_id AS VARCHAR), '') AS owner_id_text
FROM resources r
LEFT JOIN templates tp ON tp.template_id = r.template_id
LEFT JOIN terms t ON t.term_id = r.class_id
LEFT JOIN users u ON u.user_id = r.owner_id

-- Text values cut to 12 characters, then wrapped in guillemets.
SELECT resource_id, position,
    CASE WHEN text = '' THEN text ELSE '«' || substr(text, 1, 12) || '»' END AS cleaned
FROM property_values WHERE text IS NOT NULL

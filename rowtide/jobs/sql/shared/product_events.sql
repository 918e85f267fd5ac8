SELECT *,
    new->>'name' AS name,
    new->>'description' AS description,
    TRY_CAST((new->'weight')::VARCHAR AS DOUBLE) AS weight
FROM log_events
WHERE table_name = 'products'

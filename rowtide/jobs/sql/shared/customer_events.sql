SELECT *,
    new->>'first_name' AS first_name, old->>'first_name' AS old_first_name,
    new->>'last_name' AS last_name, old->>'last_name' AS old_last_name,
    new->>'email' AS email, old->>'email' AS old_email
FROM log_events
WHERE table_name = 'customers'

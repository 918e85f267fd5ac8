SELECT id,
    if(op = 'd', old_first_name, first_name) AS first_name,
    if(op = 'd', old_last_name, last_name) AS last_name,
    if(op = 'd', old_email, email) AS email,
    op = 'd' AS is_deleted,
    min(source_ts_ms) OVER (PARTITION BY id) AS first_seen_ms,
    max(source_ts_ms) OVER (PARTITION BY id) AS last_seen_ms
FROM customer_events
QUALIFY log_no = max(log_no) OVER (PARTITION BY id)

WITH updates AS (
    SELECT * FROM customer_events WHERE op = 'u' AND old IS NOT NULL AND new IS NOT NULL
    QUALIFY log_no = min(log_no) OVER (
        PARTITION BY topic, key_text, op, source_ts_ms, commit_lsn, change_lsn, event_serial_no)
)
SELECT partition_no, offset_no, column_name, id, source_ts_ms,
    old->>column_name AS old_value, new->>column_name AS new_value
FROM (SELECT *, unnest(['first_name', 'last_name', 'email', 'phone']) AS column_name FROM updates)
WHERE old_value IS DISTINCT FROM new_value

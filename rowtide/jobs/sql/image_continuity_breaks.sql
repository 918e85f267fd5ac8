WITH changes AS (
    SELECT * FROM customer_events
    QUALIFY log_no = min(log_no) OVER (
        PARTITION BY topic, key_text, op, source_ts_ms, commit_lsn, change_lsn, event_serial_no)
)
SELECT partition_no, offset_no, id, source_ts_ms, lag(source_ts_ms) OVER w AS previous_ts_ms,
    concat_ws(',',
        CASE WHEN old_first_name IS DISTINCT FROM lag(first_name) OVER w THEN 'first_name' END,
        CASE WHEN old_last_name IS DISTINCT FROM lag(last_name) OVER w THEN 'last_name' END,
        CASE WHEN old_email IS DISTINCT FROM lag(email) OVER w THEN 'email' END
    ) AS differing_columns
FROM changes
WINDOW w AS (PARTITION BY id ORDER BY log_no)
QUALIFY op IN ('u', 'd') AND lag(op) OVER w <> 'd' AND differing_columns <> ''

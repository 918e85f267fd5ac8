SELECT DISTINCT topic, key_text, op, source_ts_ms, commit_lsn, change_lsn, event_serial_no
FROM log_events

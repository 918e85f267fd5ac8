WITH changes AS (
    SELECT * FROM product_events
    QUALIFY log_no = min(log_no) OVER (
        PARTITION BY topic, key_text, op, source_ts_ms, commit_lsn, change_lsn, event_serial_no)
)
SELECT id, count(*) FILTER (op <> 'd') OVER w AS version_no, name, description, weight,
    source_ts_ms AS valid_from_ms, lead(source_ts_ms) OVER w AS valid_to_ms,
    lead(op) OVER w AS ended_by
FROM changes
WINDOW w AS (PARTITION BY id ORDER BY log_no)
QUALIFY op <> 'd'

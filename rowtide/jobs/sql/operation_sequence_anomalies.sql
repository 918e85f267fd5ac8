WITH changes AS (
    SELECT * FROM log_events
    QUALIFY log_no = min(log_no) OVER (
        PARTITION BY topic, key_text, op, source_ts_ms, commit_lsn, change_lsn, event_serial_no)
)
SELECT topic, partition_no, offset_no, key_text,
    CASE WHEN previous_op <> 'd' THEN CASE op WHEN 'c' THEN 'create_on_live' END
         ELSE CASE op WHEN 'u' THEN 'update_on_absent' WHEN 'd' THEN 'delete_on_absent' END
    END AS anomaly,
    previous_op
FROM (SELECT *, lag(op) OVER (PARTITION BY topic, key_text ORDER BY log_no) AS previous_op
      FROM changes)
WHERE anomaly IS NOT NULL

WITH changes AS (SELECT * FROM customer_events WHERE op <> 'r')
SELECT id, m.op AS merge_op, m.source_ts_ms AS merge_ts_ms, l.op AS log_op,
    l.source_ts_ms AS log_ts_ms,
    m.first_name IS DISTINCT FROM l.first_name OR m.last_name IS DISTINCT FROM l.last_name
        OR m.email IS DISTINCT FROM l.email AS values_differ
FROM (SELECT * FROM changes QUALIFY merge_no = max(merge_no) OVER (PARTITION BY id)) m
JOIN (SELECT * FROM changes QUALIFY log_no = max(log_no) OVER (PARTITION BY id)) l USING (id)
WHERE m.op <> l.op OR m.source_ts_ms IS DISTINCT FROM l.source_ts_ms
    OR m.commit_lsn IS DISTINCT FROM l.commit_lsn OR m.change_lsn IS DISTINCT FROM l.change_lsn
    OR m.event_serial_no IS DISTINCT FROM l.event_serial_no

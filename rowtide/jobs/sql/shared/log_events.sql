-- The events of the replicated topics, numbered in log order and in order of processing time.
SELECT *,
    row_number() OVER (
        ORDER BY source_ts_ms NULLS FIRST, commit_lsn NULLS FIRST, change_lsn NULLS FIRST,
                 event_serial_no NULLS FIRST, partition_no, offset_no, topic
    ) AS log_no,
    row_number() OVER (
        ORDER BY processed_ts_ms::HUGEINT * 100000000000000 + source_ts_ms NULLS FIRST,
                 commit_lsn NULLS FIRST, change_lsn NULLS FIRST, event_serial_no NULLS FIRST,
                 partition_no, offset_no, topic
    ) AS merge_no
FROM keyed_records
WHERE op IN ('r', 'c', 'u', 'd') AND key_text IS NOT NULL

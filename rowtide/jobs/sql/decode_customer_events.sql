SELECT partition_no, offset_no, op, id,
    old->>'first_name' AS before_first_name, old->>'last_name' AS before_last_name,
    old->>'email' AS before_email,
    new->>'first_name' AS after_first_name, new->>'last_name' AS after_last_name,
    new->>'email' AS after_email,
    epoch_ms(source_ts_ms) AS source_time, processed_ts_ms, commit_lsn, change_lsn, event_serial_no
FROM keyed_records WHERE table_name = 'customers'

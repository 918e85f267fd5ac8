SELECT p.* EXCLUDE (start_lsn), epoch_ms(commit_time) AS source_ts_ms
FROM paired_changes p LEFT JOIN commit_times USING (start_lsn)

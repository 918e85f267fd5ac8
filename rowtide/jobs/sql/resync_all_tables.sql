SELECT table_id, key_text, source_ts_ms, partition_no, offset_no
FROM log_events JOIN listed_tables USING (topic)
QUALIFY log_no = max(log_no) OVER (PARTITION BY topic, key_text) AND op <> 'd'

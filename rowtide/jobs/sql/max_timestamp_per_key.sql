SELECT topic, key_text, max(source_ts_ms) AS max_ts_ms, epoch_ms(max(source_ts_ms)) AS max_time
FROM keyed_records WHERE key_text IS NOT NULL
GROUP BY ALL

SELECT id, op AS last_op, source_ts_ms AS last_ts_ms,
    max(source_ts_ms) FILTER (op = 'r') OVER () AS snapshot_ts_ms
FROM customer_events WHERE source_ts_ms IS NOT NULL
QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op <> 'd' AND source_ts_ms < snapshot_ts_ms

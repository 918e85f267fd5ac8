SELECT id, name, description, weight, source_ts_ms
FROM product_events
QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op <> 'd'

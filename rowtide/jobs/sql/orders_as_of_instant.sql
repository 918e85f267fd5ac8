SELECT id, order_date, purchaser, quantity, product_id, source_ts_ms AS version_ts_ms
FROM order_events WHERE source_ts_ms <= 1742040000000
QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op <> 'd'

SELECT id, old_order_date AS order_date, old_purchaser AS purchaser, old_quantity AS quantity,
    old_product_id AS product_id, epoch_ms(source_ts_ms) AS deleted_at
FROM order_events
QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op = 'd'

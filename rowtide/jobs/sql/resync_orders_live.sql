SELECT id, order_date, purchaser, quantity, product_id
FROM order_events
QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op <> 'd'

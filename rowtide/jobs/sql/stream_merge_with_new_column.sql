SELECT id, first_name, last_name, email, new->>'phone' AS phone
FROM customer_events
QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op <> 'd'

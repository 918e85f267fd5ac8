SELECT DISTINCT id, first_name, last_name, email FROM customer_events WHERE op = 'r'

SELECT o.id AS order_id, order_date, quantity, purchaser, product_id, last_name, email,
    name AS product_name
FROM (SELECT * FROM order_events
      QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op <> 'd') o
LEFT JOIN (SELECT * FROM customer_events
           QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op <> 'd') c
    ON c.id = purchaser
LEFT JOIN (SELECT * FROM product_events
           QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op <> 'd') p
    ON p.id = product_id

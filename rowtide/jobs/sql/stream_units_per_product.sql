SELECT product_id, count(*) AS live_orders, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT * FROM order_events QUALIFY log_no = max(log_no) OVER (PARTITION BY id))
WHERE op <> 'd'
GROUP BY product_id

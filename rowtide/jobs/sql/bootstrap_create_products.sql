SELECT DISTINCT id, left(name, 255) AS name, left(description, 512) AS description, weight
FROM product_events WHERE op = 'r'

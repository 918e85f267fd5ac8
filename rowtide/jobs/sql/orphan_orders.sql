WITH live AS (
    SELECT * FROM order_events QUALIFY log_no = max(log_no) OVER (PARTITION BY id) AND op <> 'd'
),
links AS (
    SELECT id AS order_id, 'purchaser' AS column_name, 'customers' AS parent,
        purchaser AS referenced_id
    FROM live
    UNION ALL
    SELECT id, 'product_id', 'products', product_id FROM live
)
SELECT order_id, column_name, referenced_id, if(last_op IS NULL, 'never_seen', 'deleted') AS cause
FROM links
LEFT JOIN (SELECT table_name, id, arg_max(op, log_no) AS last_op FROM log_events GROUP BY ALL)
    ON table_name = parent AND id = referenced_id
WHERE referenced_id IS NOT NULL AND (last_op IS NULL OR last_op = 'd')

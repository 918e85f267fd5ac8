WITH newest AS (
    SELECT * FROM order_events WHERE op <> 'r'
    QUALIFY merge_no = max(merge_no) OVER (PARTITION BY id)
),
matched AS (
    SELECT c.id, op, count(t.id) AS target_rows,
        count(t.id) FILTER (
            t.order_date IS DISTINCT FROM c.order_date
            OR t.purchaser IS DISTINCT FROM c.purchaser
            OR t.quantity IS DISTINCT FROM c.quantity
            OR t.product_id IS DISTINCT FROM c.product_id
        ) AS differing
    FROM newest c LEFT JOIN brz_orders t ON t.id = c.id
    GROUP BY ALL
)
SELECT id, op, target_rows,
    CASE WHEN op = 'd' THEN if(target_rows > 0, 'delete', 'ignore')
         ELSE if(target_rows > 0, 'update', 'insert') END AS action,
    CASE WHEN op = 'd' THEN target_rows WHEN target_rows = 0 THEN 1 ELSE differing END
        AS rows_altered
FROM matched

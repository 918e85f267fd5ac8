WITH expected AS (
    SELECT * FROM order_events WHERE source_ts_ms < 1742601600000
    QUALIFY log_no = max(log_no) OVER (PARTITION BY id)
),
compared AS (
    SELECT id, op, source_ts_ms AS last_ts_ms, count(t.id) AS target_rows,
        count(t.id) FILTER (
            t.order_date IS DISTINCT FROM e.order_date
            OR t.purchaser IS DISTINCT FROM e.purchaser
            OR t.quantity IS DISTINCT FROM e.quantity
            OR t.product_id IS DISTINCT FROM e.product_id
        ) AS differing
    FROM expected e FULL JOIN brz_orders t USING (id)
    WHERE id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT id,
    CASE WHEN op IS NULL THEN 'unknown'
         WHEN op = 'd' THEN if(target_rows > 0, 'ghost', NULL)
         WHEN target_rows = 0 THEN 'missing'
         WHEN differing > 0 THEN 'stale' END AS problem,
    target_rows, last_ts_ms
FROM compared WHERE problem IS NOT NULL

WITH first_changes AS (
    SELECT * FROM order_events
    WHERE op <> 'r' AND source_ts_ms >= 1742428800000 AND source_ts_ms < 1742601600000
    QUALIFY log_no = min(log_no) OVER (PARTITION BY id)
)
SELECT t.* FROM brz_orders t ANTI JOIN first_changes USING (id)
UNION ALL
SELECT id, old_order_date, old_purchaser, old_quantity, old_product_id
FROM first_changes WHERE op <> 'c'

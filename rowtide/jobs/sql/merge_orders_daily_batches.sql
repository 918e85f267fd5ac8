-- The last day decides the values. A delete on any day leaves at most one row of a repeated id.
WITH daily AS (
    SELECT * FROM order_events WHERE op <> 'r'
    QUALIFY merge_no = max(merge_no) OVER (PARTITION BY id, append_time::DATE)
),
newest AS (
    SELECT *, bool_or(op = 'd') OVER (PARTITION BY id) AS was_deleted FROM daily
    QUALIFY append_time = max(append_time) OVER (PARTITION BY id)
)
SELECT t.* FROM brz_orders t ANTI JOIN newest USING (id)
UNION ALL
SELECT c.id, c.order_date, c.purchaser, c.quantity, c.product_id
FROM newest c LEFT JOIN brz_orders t ON t.id = CASE WHEN NOT was_deleted THEN c.id END
WHERE op <> 'd'

SELECT id, order_date, purchaser, quantity, product_id
FROM order_events
QUALIFY op <> 'd' AND row_number() OVER (
    PARTITION BY id ORDER BY op <> 'r' DESC, CASE WHEN op = 'r' THEN log_no ELSE merge_no END DESC
) = 1

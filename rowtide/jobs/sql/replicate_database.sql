WITH shop_events AS (
    SELECT table_name, op, merge_no, id, first_name, last_name, email FROM customer_events
    UNION ALL BY NAME
    SELECT table_name, op, merge_no, id, order_date, purchaser, product_id, quantity
    FROM order_events
    UNION ALL BY NAME
    SELECT table_name, op, merge_no, id, name, description, weight FROM product_events
    UNION ALL BY NAME
    SELECT table_name, op, merge_no, id,
        TRY_CAST(regexp_extract((new->'product_id')::VARCHAR, '^-?[0-9]+$') AS BIGINT)
            AS product_id,
        TRY_CAST(regexp_extract((new->'quantity')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS quantity
    FROM log_events WHERE table_name = 'products_on_hand'
)
SELECT * EXCLUDE (op, merge_no) FROM shop_events
QUALIFY op <> 'd'
    AND row_number() OVER (PARTITION BY table_name, id ORDER BY op <> 'r' DESC, merge_no DESC) = 1

SELECT id AS product_id, op = 'd' AS is_deleted,
    CASE WHEN op <> 'd'
        THEN TRY_CAST(regexp_extract((new->'quantity')::VARCHAR, '^-?[0-9]+$') AS INTEGER)
    END AS quantity,
    source_ts_ms
FROM log_events WHERE table_name = 'products_on_hand'
QUALIFY log_no = max(log_no) OVER (PARTITION BY id)

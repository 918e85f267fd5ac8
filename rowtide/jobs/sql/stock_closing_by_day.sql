SELECT id AS product_id, closing_day,
    TRY_CAST(regexp_extract((new->'quantity')::VARCHAR, '^-?[0-9]+$') AS INTEGER) AS quantity,
    (closing_day - epoch_ms(source_ts_ms)::DATE)::INTEGER AS days_unchanged
FROM log_events
JOIN (SELECT DATE '2025-03-01' + n::INTEGER AS closing_day FROM range(30) days(n))
    ON epoch_ms(source_ts_ms)::DATE <= closing_day
WHERE table_name = 'products_on_hand'
QUALIFY log_no = max(log_no) OVER (PARTITION BY id, closing_day) AND op <> 'd'

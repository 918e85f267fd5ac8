-- The typed targets of the five replicated tables, each row as JSON, counted by catalog column.
WITH target_rows AS (
    SELECT 'customers' AS table_name, to_json(t) AS content FROM (
        SELECT DISTINCT id, left(first_name, 255) AS first_name, left(last_name, 255) AS last_name,
            left(email, 255) AS email
        FROM customer_events WHERE op = 'r') t
    UNION ALL
    SELECT 'orders', to_json(t) FROM (
        SELECT DISTINCT id, order_date, purchaser, quantity, product_id
        FROM order_events WHERE op = 'r') t
    UNION ALL
    SELECT 'products', to_json(t) FROM (
        SELECT DISTINCT id, left(name, 255) AS name, left(description, 512) AS description, weight
        FROM product_events WHERE op = 'r') t
    UNION ALL
    SELECT 'products_on_hand', to_json(t) FROM (
        SELECT DISTINCT id AS product_id,
            TRY_CAST(regexp_extract((new->'quantity')::VARCHAR, '^-?[0-9]+$') AS INTEGER)
                AS quantity
        FROM log_events WHERE table_name = 'products_on_hand' AND op = 'r') t
    UNION ALL
    SELECT 'parcels', to_json(t) FROM (
        SELECT DISTINCT id AS order_id, parcel_no, left(tracking_uid, 36) AS tracking_uid,
            left(carrier, 20) AS carrier, fragile, priority, weight_kg, fee::VARCHAR AS fee,
            ship_date, packed_at, scanned_at, epoch_us(promised_at) AS promised_at, pickup_time,
            hex(seal) AS seal, manifest, left(new->>'route_node', 892) AS route_node
        FROM parcel_events WHERE op = 'r') t
)
SELECT table_id, column_name,
    count(content) AS row_count,
    count(content) - count(content->>column_name) AS null_count,
    count(DISTINCT content->>column_name) AS distinct_count
FROM listed_tables
JOIN source_columns USING (db_name, schema_name, table_name)
LEFT JOIN target_rows USING (table_name)
GROUP BY ALL

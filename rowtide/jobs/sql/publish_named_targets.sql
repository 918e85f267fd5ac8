-- Every event of the five replicated tables as a JSON row; the deciding ones are then counted.
WITH event_rows AS (
    SELECT merge_no, to_json(struct_pack(id, first_name, last_name, email)) AS content
    FROM customer_events
    UNION ALL
    SELECT merge_no, to_json(struct_pack(id, order_date, purchaser, quantity, product_id))
    FROM order_events
    UNION ALL
    SELECT merge_no, to_json(struct_pack(id, name, description, weight)) FROM product_events
    UNION ALL
    SELECT merge_no, to_json(struct_pack(
        product_id := id,
        quantity := TRY_CAST(regexp_extract((new->'quantity')::VARCHAR, '^-?[0-9]+$') AS INTEGER)))
    FROM log_events WHERE table_name = 'products_on_hand'
    UNION ALL
    SELECT merge_no, to_json(struct_pack(
        order_id := id, parcel_no := parcel_no, tracking_uid := tracking_uid, carrier := carrier,
        fragile := fragile, priority := priority, weight_kg := weight_kg, fee := fee::VARCHAR,
        ship_date := ship_date, packed_at := packed_at, scanned_at := scanned_at,
        promised_at := epoch_us(promised_at), pickup_time := pickup_time, seal := hex(seal),
        manifest := manifest, route_node := new->>'route_node'))
    FROM parcel_events
),
live AS (
    SELECT table_name, content FROM log_events JOIN event_rows USING (merge_no)
    QUALIFY op <> 'd' AND 1 = row_number() OVER (
        PARTITION BY table_name, key_text ORDER BY op <> 'r' DESC, merge_no DESC)
),
published AS (
    SELECT table_name, column_name,
        row_number() OVER (PARTITION BY table_name ORDER BY ordinal_no) AS column_no,
        coalesce(column_type, 'string') AS column_type
    FROM listed_tables
    JOIN source_columns USING (db_name, schema_name, table_name)
    LEFT JOIN (VALUES ('bigint', 'bigint'), ('int', 'int'), ('smallint', 'smallint'),
                      ('tinyint', 'smallint'), ('bit', 'boolean'), ('float', 'double'),
                      ('real', 'double'), ('money', 'decimal(19,4)'), ('date', 'date'),
                      ('datetime', 'timestamp_ntz'), ('datetime2', 'timestamp_ntz'),
                      ('datetimeoffset', 'timestamp'), ('varbinary', 'binary')
              ) types(source_type, column_type)
        ON source_type = lower(split_part(type_name, ' ', 1))
    QUALIFY bool_or(is_key) OVER (PARTITION BY table_name)
)
SELECT 'brz.' || table_name AS target_name, column_name, column_no, column_type,
    count(content) AS row_count,
    count(content) - count(content->>column_name) AS null_count,
    count(DISTINCT content->>column_name) AS distinct_count
FROM published LEFT JOIN live USING (table_name)
GROUP BY ALL

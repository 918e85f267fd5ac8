SELECT topic, partition_no, offset_no,
    CASE WHEN table_name IS NULL THEN 'malformed'
         WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
         WHEN key_text IS NULL THEN 'no_key'
         WHEN op <> 'd' AND new IS NULL THEN 'no_after'
         WHEN source_ts_ms IS NULL OR processed_ts_ms IS NULL THEN 'no_time' END AS reason
FROM records LEFT JOIN keyed_records USING (topic, partition_no, offset_no)
WHERE record_content IS NOT NULL AND reason IS NOT NULL
    AND topic IN ('hub1.shop.dbo.customers', 'hub1.shop.dbo.orders', 'hub1.shop.dbo.products',
                  'hub1.shop.dbo.products_on_hand', 'hub1.depot.ops.parcels')

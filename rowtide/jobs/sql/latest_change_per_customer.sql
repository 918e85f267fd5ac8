SELECT id, op,
    if(op = 'd', NULL, first_name) AS first_name,
    if(op = 'd', NULL, last_name) AS last_name,
    if(op = 'd', NULL, email) AS email,
    source_ts_ms, processed_ts_ms, partition_no, offset_no
FROM customer_events WHERE op <> 'r'
QUALIFY merge_no = max(merge_no) OVER (PARTITION BY id)
